-- Each requested author's book by the answers of the time, and by today's.
-- uses: chosen_books
WITH timely AS (
  SELECT * FROM search_answers JOIN unique_requests USING (request_id)
  WHERE epoch_us(fetched_at) <= epoch_us(requested_at) + 60000000
  QUALIFY row_number() OVER (PARTITION BY request_id, slot, tier ORDER BY fetched_at DESC,
    response_id DESC) = 1
), chosen AS (
  SELECT * FROM timely WHERE valid QUALIFY tier = min(tier) OVER (PARTITION BY request_id, slot)
)
SELECT request_id, slot,
  CASE tier WHEN 1 THEN 'complete' WHEN 2 THEN 'partial' ELSE 'unresolved' END AS coverage,
  response_id, chosen.text_url, chosen_books.text_url AS current_url,
  chosen.text_url IS DISTINCT FROM chosen_books.text_url AS changed
FROM parse_author_requests LEFT JOIN chosen USING (request_id, slot)
LEFT JOIN chosen_books USING (request_id, slot)
