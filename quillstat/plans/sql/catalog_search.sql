-- The books that have all terms of each search.
-- uses: parse_author_requests, book_facts
WITH names AS (
  SELECT DISTINCT first_name, last_name,
    regexp_extract_all(lower(first_name || ' ' || last_name), '[\pL\p{Nd}]+') AS terms
  FROM parse_author_requests
), searches AS (
  SELECT first_name, last_name, unnest([1, 2]) AS tier,
    unnest([list_distinct(terms || ['complete', 'works']), list_distinct(terms)]) AS wanted
  FROM names WHERE len(terms) > 0
), postings AS (
  SELECT DISTINCT book_id, result_rank,
    unnest(regexp_extract_all(lower(concat_ws(' ', title, author_name)), '[\pL\p{Nd}]+')) AS term
  FROM book_facts
)
SELECT first_name, last_name, tier, book_id,
  row_number() OVER (PARTITION BY first_name, last_name, tier ORDER BY result_rank NULLS LAST,
    book_id) AS hit_no
FROM (SELECT *, unnest(wanted) AS term FROM searches) JOIN postings USING (term)
GROUP BY first_name, last_name, tier, book_id, result_rank HAVING count(*) = max(len(wanted))
