-- Consecutive readings where speed halves within 300 s.
WITH r AS (SELECT DISTINCT link_id, avg_speed, travel_time, "timestamp" FROM traffic_data
           WHERE "timestamp" IS NOT NULL AND isfinite(avg_speed) AND avg_speed > 0),
p AS (SELECT link_id, "timestamp" AS from_timestamp, avg_speed AS from_speed,
             lead("timestamp") OVER w AS to_timestamp, lead(avg_speed) OVER w AS to_speed
      FROM r WINDOW w AS (PARTITION BY link_id ORDER BY "timestamp", avg_speed, travel_time NULLS FIRST))
SELECT link_id, from_timestamp, to_timestamp, from_speed, to_speed FROM p
WHERE to_timestamp - from_timestamp <= 300 AND to_speed <= from_speed * (1 - 0.5)
