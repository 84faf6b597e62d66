-- The word counts that differ between successive good downloads.
-- uses: download_tokens
WITH steps AS (
  SELECT download_id, text_url,
    lag(download_id) OVER (PARTITION BY text_url ORDER BY fetched_at, download_id) AS previous_id
  FROM good_downloads QUALIFY previous_id IS NOT NULL
), uses AS (
  SELECT steps.*, words, true AS is_new FROM steps JOIN download_tokens USING (download_id)
  UNION ALL
  SELECT steps.*, words, false FROM steps JOIN download_tokens t ON t.download_id = previous_id
)
SELECT download_id, words, previous_id, text_url,
  count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM uses GROUP BY ALL HAVING old_count <> new_count
