-- Consecutive distinct reading times of a link more than 300 s apart.
WITH t AS (SELECT DISTINCT link_id, "timestamp" FROM traffic_data WHERE "timestamp" IS NOT NULL),
p AS (SELECT link_id, "timestamp" AS gap_start,
             lead("timestamp") OVER (PARTITION BY link_id ORDER BY "timestamp") AS gap_end FROM t)
SELECT link_id, gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM p WHERE gap_end - gap_start > 300
