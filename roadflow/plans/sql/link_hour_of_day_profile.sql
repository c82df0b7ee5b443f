-- Per link and local (UTC+9) hour of day: count, mean, min and max finite speed.
SELECT link_id,
       CAST(floor((("timestamp" + 32400) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour_of_day,
       count(*) AS readings, avg(avg_speed) AS mean_speed,
       min(avg_speed) AS min_speed, max(avg_speed) AS max_speed
FROM traffic_data
WHERE "timestamp" IS NOT NULL AND isfinite(avg_speed)
GROUP BY 1, 2
