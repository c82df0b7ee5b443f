-- Only the newest reading of link 1000000057.
SELECT link_id, avg_speed, travel_time, "timestamp"
FROM traffic_data
WHERE link_id = '1000000057'
ORDER BY "timestamp" DESC NULLS LAST, avg_speed ASC NULLS FIRST, travel_time ASC NULLS FIRST
LIMIT 1
