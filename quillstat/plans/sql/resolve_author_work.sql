-- Each requested author's first valid first hit in the local catalog.
-- uses: catalog_first_hit
WITH chosen AS (
  SELECT * FROM (SELECT *, regexp_extract_all(author_name, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts
    FROM catalog_first_hit)
  WHERE lower(left(parts[1], -1)) = last_name AND lower(parts[2]) = first_name
    AND text_url IS NOT NULL
  QUALIFY tier = min(tier) OVER (PARTITION BY first_name, last_name)
)
SELECT request_id, slot,
  CASE tier WHEN 1 THEN 'complete' WHEN 2 THEN 'partial' ELSE 'unresolved' END AS coverage,
  book_id, title, text_url
FROM parse_author_requests LEFT JOIN chosen USING (first_name, last_name)
