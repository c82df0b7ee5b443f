-- link_stats over the last ten minutes.
SELECT link_id, avg(avg_speed) AS avg_speed_mean, count(*) AS "count"
FROM traffic_data
WHERE "timestamp" >= 1773532800 - 600
GROUP BY link_id
