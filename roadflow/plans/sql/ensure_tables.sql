-- Row counts of the two stored tables.
SELECT 'traffic_data' AS table_name, count(*) AS row_count FROM traffic_data
UNION ALL
SELECT 'cctv_streams', count(*) FROM cctv_streams
