-- All readings of link 1000000057, matched exactly.
SELECT link_id, avg_speed, travel_time, "timestamp"
FROM traffic_data
WHERE link_id = '1000000057'
