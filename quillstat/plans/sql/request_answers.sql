-- The messages that explain what becomes of each request.
-- uses: request_statuses
WITH authors AS (
  SELECT request_id, slot, p.first_name || ' ' || p.last_name AS author_name, coverage, title,
    text_url, coalesce(text_url IN (SELECT text_url FROM current_texts), false) AS served
  FROM parse_author_requests p LEFT JOIN chosen_books USING (request_id, slot)
  QUALIFY lag(served, 1, true) OVER (PARTITION BY request_id ORDER BY slot)
), messages AS (
  SELECT *, 1 AS step, if(coverage = 'complete', 'found_complete', 'no_complete_works') AS message
  FROM authors
  UNION ALL
  SELECT *, 2, if(coverage = 'partial', 'found_partial', 'not_found')
  FROM authors WHERE coverage IS DISTINCT FROM 'complete'
  UNION ALL
  SELECT *, 3, 'no_text' FROM authors WHERE coverage IS NOT NULL AND NOT served
  UNION ALL BY NAME
  SELECT request_id, CASE status WHEN 'malformed' THEN 'wrong_form' WHEN 'compared' THEN 'accepted'
    ELSE 'choose_again' END AS message
  FROM request_statuses
)
SELECT request_id,
  row_number() OVER (PARTITION BY request_id ORDER BY slot NULLS LAST, step)::INT AS message_no,
  message, slot, author_name, if(message = 'found_partial', title, NULL) AS title,
  if(message IN ('found_complete', 'found_partial', 'no_text'), text_url, NULL) AS text_url
FROM messages
