-- Readings with a positive travel time.
SELECT link_id, avg_speed, travel_time, "timestamp" FROM traffic_data WHERE travel_time > 0
