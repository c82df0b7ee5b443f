-- Readings more than three population deviations below their link's mean speed.
WITH r AS (SELECT link_id, "timestamp", avg_speed FROM traffic_data
           WHERE "timestamp" IS NOT NULL AND isfinite(avg_speed)),
s AS (SELECT link_id, avg(avg_speed) AS mean_speed, stddev_pop(avg_speed) AS std_speed
      FROM r GROUP BY link_id HAVING count(*) >= 30)
SELECT r.link_id, r."timestamp", r.avg_speed, s.mean_speed, s.std_speed,
       (r.avg_speed - s.mean_speed) / s.std_speed AS z
FROM r JOIN s USING (link_id)
WHERE s.std_speed > 0 AND r.avg_speed < s.mean_speed - 3 * s.std_speed
