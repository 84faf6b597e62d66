-- The catalog with each book's newest sighting merged in.
-- uses: book_facts, catalog_scan
WITH seen AS (
  SELECT book_id, title, author_name, text_url, fetched_at
  FROM catalog_scan JOIN usable_responses USING (response_id) WHERE book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC, response_id DESC,
    result_no DESC) = 1
)
SELECT book_id, s.title, s.author_name, s.text_url, fetched_at AS seen_at,
  CASE WHEN b.book_id IS NULL THEN 'inserted'
    WHEN s.title IS DISTINCT FROM b.title OR s.author_name IS DISTINCT FROM b.author_name
      OR s.text_url IS DISTINCT FROM b.text_url THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM seen s LEFT JOIN book_facts b USING (book_id)
UNION ALL
SELECT book_id, title, author_name, text_url, NULL, 'unchanged' FROM book_facts
ANTI JOIN seen USING (book_id)
