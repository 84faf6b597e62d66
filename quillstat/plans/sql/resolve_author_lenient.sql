-- Each requested author's best book among all that credit them.
-- uses: parse_author_requests, book_facts
WITH credits AS (
  SELECT *, regexp_extract_all(unnest(authors).name, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts
  FROM book_facts WHERE text_url IS NOT NULL
), candidates AS (
  SELECT DISTINCT lower(parts[2]) AS given, lower(left(parts[1], -1)) AS family, book_id,
    result_rank, text_url,
    if(list_has_all(regexp_extract_all(lower(title), '[\pL\p{Nd}]+'), ['complete', 'works']),
      'complete', 'partial') AS kind
  FROM credits
)
SELECT request_id, slot, count(book_id) OVER (PARTITION BY request_id, slot) AS n_candidates,
  coalesce(kind, 'unresolved') AS coverage, book_id, text_url
FROM parse_author_requests
LEFT JOIN candidates ON given = lower(first_name) AND family = lower(last_name)
QUALIFY row_number() OVER (PARTITION BY request_id, slot ORDER BY kind, result_rank NULLS LAST,
  book_id) = 1
