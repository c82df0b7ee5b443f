-- The stored readings as they are.
SELECT link_id, avg_speed, travel_time, "timestamp" FROM traffic_data
