-- First valid offer of every id that is not in the catalog.
WITH v AS (
  SELECT * FROM (SELECT DISTINCT * FROM camera_offers)
  WHERE id IS NOT NULL AND length(id) <= 50 AND name IS NOT NULL AND length(name) <= 100
    AND stream_url IS NOT NULL
), f AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1
)
SELECT id, name, stream_url, batch_id, seq FROM f
WHERE NOT EXISTS (SELECT 1 FROM cctv_streams c WHERE c.id = f.id)
