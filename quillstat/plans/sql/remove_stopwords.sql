-- Each chunk's last piece that is no stop word, or an empty string.
-- uses: strip_digits, english_stop_words
WITH pieces AS (
  SELECT book_id, line_no, chunk_no, generate_subscripts(parts, 1) AS piece_no,
    unnest(parts) AS piece
  FROM (SELECT *, regexp_extract_all(words, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts FROM strip_digits)
), kept AS (
  SELECT book_id, line_no, chunk_no, arg_max(piece, piece_no) || ' ' AS token
  FROM pieces WHERE piece NOT IN (SELECT word FROM english_stop_words) GROUP BY ALL
)
SELECT book_id, line_no, chunk_no, coalesce(token, '') AS words
FROM strip_digits LEFT JOIN kept USING (book_id, line_no, chunk_no)
