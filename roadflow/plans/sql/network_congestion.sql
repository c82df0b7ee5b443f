-- Per clock hour: links seen, and their mean speed as a share of their free-flow speed.
WITH rows_once AS (
  SELECT DISTINCT link_id, avg_speed, travel_time, "timestamp" FROM traffic_data
  WHERE isfinite("timestamp") AND isfinite(avg_speed) AND avg_speed > 0
), free AS (
  SELECT link_id, max(speed) AS free_flow FROM (
    SELECT link_id, avg(avg_speed) AS speed FROM rows_once
    GROUP BY link_id, CAST(floor(("timestamp" + 32400) / 3600) AS BIGINT) % 24) GROUP BY link_id
), hours AS (
  SELECT link_id, CAST(floor("timestamp" / 3600) AS BIGINT) * 3600 AS hour_start, avg(avg_speed) AS speed
  FROM rows_once GROUP BY ALL
)
SELECT hour_start, count(*) AS links, avg(speed / free_flow) AS speed_index
FROM hours JOIN free USING (link_id) GROUP BY hour_start
