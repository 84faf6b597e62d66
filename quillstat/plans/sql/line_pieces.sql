-- The pieces of each chunk, and whether they are stop words.
-- uses: line_chunks, english_stop_words
SELECT *, piece IN (SELECT word FROM english_stop_words) AS is_stop
FROM (
  SELECT book_id, line_no, chunk_no, generate_subscripts(pieces, 1) AS piece_no,
    unnest(pieces) AS piece
  FROM (SELECT *, regexp_extract_all(chunk, '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+') AS pieces
    FROM line_chunks)
)
