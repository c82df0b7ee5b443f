-- Per link and UTC day: volume, finite speed range and mean, suspect values.
SELECT link_id, DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day,
       count(*) AS readings,
       avg(CASE WHEN isfinite(avg_speed) THEN avg_speed END) AS mean_speed,
       min(CASE WHEN isfinite(avg_speed) THEN avg_speed END) AS min_speed,
       max(CASE WHEN isfinite(avg_speed) THEN avg_speed END) AS max_speed,
       count(*) FILTER (WHERE avg_speed IS NULL) AS null_speeds,
       count(*) FILTER (WHERE avg_speed IS NOT NULL AND (NOT isfinite(avg_speed) OR avg_speed <= 0)) AS bad_speeds,
       count(*) FILTER (WHERE travel_time IS NULL OR travel_time <= 0) AS bad_travel_times
FROM traffic_data
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
