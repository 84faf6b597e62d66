-- The three closest known names within two edits of each unknown one.
-- DuckDB measures edits in bytes, so each pair is first rewritten in single-byte characters.
-- uses: parse_author_requests, book_facts
WITH known AS (
  SELECT DISTINCT lower(parts[2] || ' ' || left(parts[1], -1)) AS suggestion
  FROM (SELECT regexp_extract_all(author_name, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts
    FROM book_facts)
  WHERE len(parts) >= 2
), typed AS (
  SELECT lower(first_name || ' ' || last_name) AS typed_name FROM parse_author_requests
  EXCEPT SELECT suggestion FROM known
), measured AS (
  SELECT typed_name, suggestion,
    regexp_replace(typed_name || suggestion, '[[:ascii:]]', '', 'g') AS wide,
    levenshtein(
      translate(typed_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
      translate(suggestion, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    )::INT AS distance
  FROM typed JOIN known ON length(suggestion) BETWEEN length(typed_name) - 2
    AND length(typed_name) + 2
)
SELECT typed_name,
  row_number() OVER (PARTITION BY typed_name ORDER BY distance, suggestion)::INT AS rank,
  suggestion, distance
FROM measured WHERE distance <= 2 QUALIFY rank <= 3
