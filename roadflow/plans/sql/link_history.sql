-- The newest 50 readings of link 1000000057.
SELECT * FROM (
  SELECT row_number() OVER (
           ORDER BY "timestamp" DESC NULLS LAST,
                    avg_speed ASC NULLS FIRST, travel_time ASC NULLS FIRST) AS position,
         link_id, avg_speed, travel_time, "timestamp"
  FROM traffic_data
  WHERE link_id = '1000000057'
) WHERE position <= 50
