-- The books that each usable response lists.
-- uses: usable_responses
SELECT response_id, result_no::INT AS result_no, total_hits, (result ->> 'id')::BIGINT AS book_id,
  result ->> 'title' AS title, result ->> '$.authors[0].name' AS author_name,
  result ->> '$.formats."text/plain"' AS text_url
FROM (
  SELECT response_id, total_hits, generate_subscripts(results, 1) AS result_no,
    unnest(results) AS result
  FROM usable_responses
)
