-- First valid offer per id by (batch_id, seq), with the number of valid offers.
WITH v AS (
  SELECT * FROM (SELECT DISTINCT * FROM camera_offers)
  WHERE id IS NOT NULL AND length(id) <= 50 AND name IS NOT NULL AND length(name) <= 100
    AND stream_url IS NOT NULL
)
SELECT id, batch_id, seq, name, stream_url, offers FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS offers,
         row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) AS rn
  FROM v
) WHERE rn = 1
