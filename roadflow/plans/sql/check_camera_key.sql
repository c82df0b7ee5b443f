-- Offered ids offered more than once or already stored, and whether names differ.
WITH o AS (SELECT DISTINCT * FROM camera_offers WHERE id IS NOT NULL),
c AS (SELECT id, count(DISTINCT (batch_id, seq)) AS offer_count FROM o GROUP BY id),
s AS (SELECT c.id, c.offer_count,
             EXISTS (SELECT 1 FROM cctv_streams x WHERE x.id = c.id) AS stored FROM c),
n AS (SELECT id, count(DISTINCT name) >= 2 AS names_differ FROM (
        SELECT id, name FROM o
        UNION ALL
        SELECT id, name FROM cctv_streams WHERE id IN (SELECT id FROM c)) GROUP BY id)
SELECT s.id, s.offer_count, s.stored, n.names_differ
FROM s JOIN n USING (id)
WHERE s.offer_count >= 2 OR s.stored
