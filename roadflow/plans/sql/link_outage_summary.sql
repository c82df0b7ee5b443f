-- Per link and UTC day of the gap start: gaps over 300 s, their total and the longest.
WITH t AS (SELECT DISTINCT link_id, "timestamp" FROM traffic_data WHERE "timestamp" IS NOT NULL),
p AS (SELECT link_id, "timestamp" AS gap_start,
             lead("timestamp") OVER (PARTITION BY link_id ORDER BY "timestamp") AS gap_end FROM t),
g AS (SELECT link_id, gap_start, gap_end - gap_start AS gap_seconds FROM p
      WHERE gap_end - gap_start > 300)
SELECT link_id, DATE '1970-01-01' + CAST(floor(gap_start / 86400) AS INTEGER) AS day,
       count(*) AS gaps, sum(gap_seconds) AS gap_seconds, max(gap_seconds) AS longest_gap_seconds
FROM g GROUP BY 1, 2
