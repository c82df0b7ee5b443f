-- Readings stamped more than a minute after 2026-03-15 00:00 UTC.
SELECT link_id, avg_speed, travel_time, "timestamp", "timestamp" - 1773532800 AS ahead_seconds
FROM traffic_data
WHERE "timestamp" > 1773532800 + 60
