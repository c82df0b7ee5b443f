-- Distinct stored rows with their UTC day.
SELECT DISTINCT link_id, avg_speed, travel_time, "timestamp",
       DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS event_date
FROM traffic_data
