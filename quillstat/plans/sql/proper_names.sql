-- The tokens of each book that are nearly always capitalised inside a line.
-- uses: line_pieces
WITH raw_chunks AS (
  SELECT book_id, line_no, generate_subscripts(chunks, 1) AS chunk_no, unnest(chunks) AS raw
  FROM (SELECT *, regexp_extract_all(value, '[^ —\r\n]+') AS chunks FROM feed_lines)
), tokens AS (
  SELECT book_id, line_no, chunk_no, piece || ' ' AS words,
    regexp_extract_all(raw, '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+')[piece_no] AS spelling
  FROM line_pieces JOIN raw_chunks USING (book_id, line_no, chunk_no) WHERE NOT is_stop
  QUALIFY piece_no = max(piece_no) OVER (PARTITION BY book_id, line_no, chunk_no)
), counts AS (
  SELECT book_id, words, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY book_id) AS share,
    min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) FILTER (chunk_no > 1) AS n_inner,
    count(*) FILTER (chunk_no > 1 AND regexp_matches(spelling, '^\p{Lu}')) AS n_capitalised
  FROM tokens GROUP BY book_id, words
)
SELECT * EXCLUDE (n_inner, n_capitalised) FROM counts
WHERE n_inner >= 3 AND 10 * n_capitalised >= 9 * n_inner
