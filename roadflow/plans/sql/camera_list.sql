-- Every camera with its name and URL as stored.
SELECT id, name, stream_url FROM cctv_streams
