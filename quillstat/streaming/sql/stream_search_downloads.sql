-- The downloads of each response's first book within the following ten minutes.
-- uses: catalog_scan
SELECT response_id, download_id, text_url,
  (epoch_us(d.fetched_at) - epoch_us(r.fetched_at)) // 1000 AS delay_ms,
  http_status IS NOT DISTINCT FROM 200 AND text IS NOT NULL AS good
FROM catalog_scan JOIN usable_responses r USING (response_id) JOIN book_downloads d USING (text_url)
WHERE result_no = 1 AND epoch_us(d.fetched_at) - epoch_us(r.fetched_at) BETWEEN 0 AND 600000000
