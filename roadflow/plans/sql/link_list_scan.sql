-- Lines of the link list trimmed of Unicode white space, blanks dropped.
SELECT link_id FROM (
  SELECT regexp_replace(value, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS link_id
  FROM link_lines
) WHERE link_id <> ''
