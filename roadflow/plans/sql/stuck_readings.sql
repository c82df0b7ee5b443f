-- Runs of at least 5 consecutive distinct readings with equal speed and travel time.
WITH r AS (SELECT DISTINCT link_id, avg_speed, travel_time, "timestamp"
           FROM traffic_data WHERE "timestamp" IS NOT NULL),
o AS (SELECT *, lag(avg_speed) OVER w AS pa, lag(travel_time) OVER w AS pt,
             row_number() OVER w AS rn
      FROM r
      WINDOW w AS (PARTITION BY link_id
                   ORDER BY "timestamp", avg_speed NULLS FIRST, travel_time NULLS FIRST)),
f AS (SELECT *, CASE WHEN rn = 1 OR avg_speed IS DISTINCT FROM pa OR travel_time IS DISTINCT FROM pt
                     THEN 1 ELSE 0 END AS new_run FROM o),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY link_id ORDER BY rn
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM f)
SELECT link_id, min("timestamp") AS run_start, max("timestamp") AS run_end,
       count(*) AS run_length, any_value(avg_speed) AS avg_speed, any_value(travel_time) AS travel_time
FROM g GROUP BY link_id, run_id HAVING count(*) >= 5
