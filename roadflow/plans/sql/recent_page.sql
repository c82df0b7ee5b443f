-- First page (100 rows) of the last ten minutes, newest first.
SELECT * FROM (
  SELECT row_number() OVER (
           ORDER BY "timestamp" DESC, link_id ASC,
                    avg_speed ASC NULLS FIRST, travel_time ASC NULLS FIRST) AS position,
         link_id, avg_speed, travel_time, "timestamp"
  FROM traffic_data
  WHERE "timestamp" >= 1773532800 - 600
) WHERE position BETWEEN 1 AND 100
