-- Each search with its newest usable response.
-- uses: search_answers
SELECT * FROM search_answers
QUALIFY row_number() OVER (PARTITION BY request_id, slot, tier ORDER BY fetched_at DESC,
  response_id DESC) = 1
