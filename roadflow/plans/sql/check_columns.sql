-- Stored rows breaking a column constraint, with the codes broken.
SELECT * FROM (
  SELECT link_id, avg_speed, travel_time, "timestamp",
         list_filter([CASE WHEN link_id IS NULL THEN 'null_link_id' END,
                      CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
                      CASE WHEN length(link_id) > 50 THEN 'long_link_id' END], lambda x: x IS NOT NULL) AS violations
  FROM traffic_data
) WHERE len(violations) > 0
