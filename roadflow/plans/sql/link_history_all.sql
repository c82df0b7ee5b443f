-- The newest 50 readings of every link.
SELECT link_id, position, avg_speed, travel_time, "timestamp" FROM (
  SELECT row_number() OVER (
           PARTITION BY link_id
           ORDER BY "timestamp" DESC NULLS LAST,
                    avg_speed ASC NULLS FIRST, travel_time ASC NULLS FIRST) AS position,
         link_id, avg_speed, travel_time, "timestamp"
  FROM traffic_data
) WHERE position <= 50
