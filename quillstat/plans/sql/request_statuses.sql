-- What becomes of each request.
-- uses: author_corpus
SELECT *, CASE
    WHEN request_id NOT IN (SELECT request_id FROM parse_author_requests) THEN 'malformed'
    WHEN request_id NOT IN (SELECT request_id FROM chosen_books GROUP BY ALL
      HAVING count(*) = 2) THEN 'unresolved'
    WHEN request_id NOT IN (SELECT request_id FROM author_corpus) THEN 'no_text'
    ELSE 'compared' END AS status
FROM unique_requests
