-- Distinct offers that break the catalog's column constraints, with the codes.
SELECT batch_id, seq, id, violations FROM (
  SELECT batch_id, seq, id,
         list_filter([CASE WHEN id IS NULL THEN 'null_id' END,
                      CASE WHEN length(id) > 50 THEN 'long_id' END,
                      CASE WHEN name IS NULL THEN 'null_name' END,
                      CASE WHEN length(name) > 100 THEN 'long_name' END,
                      CASE WHEN stream_url IS NULL THEN 'null_url' END], lambda x: x IS NOT NULL) AS violations
  FROM (SELECT DISTINCT * FROM camera_offers)
) WHERE len(violations) > 0
