-- Camera '1', matched exactly.
SELECT id, name, stream_url FROM cctv_streams WHERE id = '1'
