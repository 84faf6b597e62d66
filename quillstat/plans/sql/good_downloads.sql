-- Downloads that brought a text, less its byte-order marks.
SELECT download_id, text_url, fetched_at, regexp_replace(text, '^\x{feff}+', '') AS text
FROM book_downloads WHERE http_status = 200 AND text IS NOT NULL
