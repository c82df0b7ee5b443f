-- Per link and UTC hour: readings, finite speeds and their mean.
SELECT link_id, CAST(floor("timestamp" / 3600) * 3600 AS BIGINT) AS hour_start,
       count(*) AS readings,
       count(CASE WHEN isfinite(avg_speed) THEN avg_speed END) AS speeds,
       avg(CASE WHEN isfinite(avg_speed) THEN avg_speed END) AS mean_speed
FROM traffic_data
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
