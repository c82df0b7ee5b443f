-- Latest reading, all-time mean, count and speed text of every link.
WITH s AS (
  SELECT link_id, avg(avg_speed) AS m, count(*) AS "count" FROM traffic_data GROUP BY link_id
), latest AS (
  SELECT link_id, "timestamp", avg_speed, travel_time FROM traffic_data
  QUALIFY row_number() OVER (
    PARTITION BY link_id
    ORDER BY "timestamp" DESC NULLS LAST, avg_speed ASC NULLS FIRST, travel_time ASC NULLS FIRST) = 1
)
SELECT l.link_id, l."timestamp" AS latest_timestamp, l.avg_speed AS latest_avg_speed,
       l.travel_time AS latest_travel_time, s.m AS avg_speed_mean, s."count",
       CASE WHEN s.m IS NULL THEN NULL
            WHEN isnan(s.m) THEN 'NaN'
            WHEN s.m = 'infinity'::DOUBLE THEN 'Infinity'
            WHEN s.m = '-infinity'::DOUBLE THEN '-Infinity'
            WHEN (abs(s.m) * 8) % 2 = 1 THEN printf('%.2f', s.m + sign(s.m) * 0.001)
            ELSE printf('%.2f', s.m) END || ' km/h' AS speed_text
FROM latest l JOIN s USING (link_id)
