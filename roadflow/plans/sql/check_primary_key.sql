-- Keys held by several rows and how many distinct value pairs they carry.
SELECT link_id, "timestamp", count(*) AS row_count,
       count(DISTINCT (avg_speed, travel_time)) AS distinct_rows
FROM traffic_data
WHERE link_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY link_id, "timestamp"
HAVING count(*) >= 2
