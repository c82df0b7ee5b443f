-- Ids only in the link list, or only in the readings table.
WITH listed AS (
  SELECT DISTINCT link_id FROM (
    SELECT regexp_replace(value, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS link_id
    FROM link_lines) WHERE link_id <> ''
), stored AS (SELECT DISTINCT link_id FROM traffic_data WHERE link_id IS NOT NULL)
SELECT link_id, 'list_only' AS side FROM listed WHERE link_id NOT IN (SELECT link_id FROM stored)
UNION ALL
SELECT link_id, 'table_only' FROM stored WHERE link_id NOT IN (SELECT link_id FROM listed)
