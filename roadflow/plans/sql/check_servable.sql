-- Readings with a null field, and links whose mean speed is null.
SELECT * FROM (
  SELECT 'reading' AS source, link_id, "timestamp",
         list_filter([CASE WHEN link_id IS NULL THEN 'link_id' END,
                      CASE WHEN avg_speed IS NULL THEN 'avg_speed' END,
                      CASE WHEN travel_time IS NULL THEN 'travel_time' END,
                      CASE WHEN "timestamp" IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS missing
  FROM traffic_data
) WHERE len(missing) > 0
UNION ALL
SELECT 'stats', link_id, CAST(NULL AS DOUBLE), ['avg_speed_mean']
FROM traffic_data GROUP BY link_id HAVING avg(avg_speed) IS NULL
