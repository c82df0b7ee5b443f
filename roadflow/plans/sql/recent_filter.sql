-- Readings of the ten minutes before 2026-03-15 00:00 UTC, no upper bound.
SELECT link_id, avg_speed, travel_time, "timestamp"
FROM traffic_data
WHERE "timestamp" >= 1773532800 - 600
