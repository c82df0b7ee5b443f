-- The newest reading of every link.
SELECT link_id, avg_speed, travel_time, "timestamp"
FROM traffic_data
QUALIFY row_number() OVER (
  PARTITION BY link_id
  ORDER BY "timestamp" DESC NULLS LAST, avg_speed ASC NULLS FIRST, travel_time ASC NULLS FIRST) = 1
