-- Rows and links of the recent page, link 1000000057's history and the statistics.
WITH recent AS (
  SELECT * FROM traffic_data WHERE "timestamp" >= 1773532800 - 600
  ORDER BY "timestamp" DESC, link_id, avg_speed NULLS FIRST, travel_time NULLS FIRST LIMIT 100
), history AS (
  SELECT * FROM traffic_data WHERE link_id = '1000000057'
  ORDER BY "timestamp" DESC NULLS LAST, avg_speed NULLS FIRST, travel_time NULLS FIRST LIMIT 50
), stats AS (
  SELECT link_id FROM traffic_data GROUP BY link_id
)
SELECT 'recent' AS result, count(*) AS row_count, count(DISTINCT link_id) AS link_count FROM recent
UNION ALL
SELECT 'history', count(*), count(DISTINCT link_id) FROM history
UNION ALL
SELECT 'stats', count(*), count(DISTINCT link_id) FROM stats
