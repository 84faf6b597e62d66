-- The latest good download of each URL.
-- uses: good_downloads
SELECT * FROM good_downloads
QUALIFY row_number() OVER (PARTITION BY text_url ORDER BY fetched_at DESC, download_id DESC) = 1
