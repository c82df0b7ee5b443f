-- Mean of the non-null speeds and number of rows per link.
SELECT link_id, avg(avg_speed) AS avg_speed_mean, count(*) AS "count"
FROM traffic_data
GROUP BY link_id
