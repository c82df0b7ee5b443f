-- Request URL of every listed link, with the key as a placeholder.
SELECT link_id, 'http://api.example:8088/{key}/xml/TrafficInfo/1/5/' || link_id || '/' AS url FROM (
  SELECT regexp_replace(value, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS link_id
  FROM link_lines
) WHERE link_id <> ''
