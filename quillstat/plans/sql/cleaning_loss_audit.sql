-- Where each book's pieces go in cleaning.
-- uses: feed_books, line_pieces, clean_tokens
WITH chunks AS (
  SELECT book_id, count(piece) AS pieces, count(*) FILTER (is_stop) AS stops
  FROM line_chunks LEFT JOIN line_pieces USING (book_id, line_no, chunk_no)
  GROUP BY book_id, line_no, chunk_no
), cut AS (
  SELECT book_id, count(*) AS n_chunks, sum(pieces) AS n_pieces, sum(stops) AS stop_pieces,
    sum(greatest(pieces - stops - 1, 0)) AS lost_pieces
  FROM chunks GROUP BY ALL
), kept AS (
  SELECT book_id, count(*) AS total_words,
    count(*) FILTER (NOT regexp_full_match(words, '[\p{L}\p{M}]+ ')) AS dirty_words
  FROM clean_tokens GROUP BY ALL
)
SELECT book_id, n_lines, coalesce(n_chunks, 0) AS n_chunks,
  coalesce(n_pieces, 0)::BIGINT AS n_pieces,
  coalesce(stop_pieces, 0)::BIGINT AS stop_pieces, coalesce(lost_pieces, 0)::BIGINT AS lost_pieces,
  coalesce(total_words, 0) AS total_words, coalesce(dirty_words, 0) AS dirty_words
FROM feed_books LEFT JOIN cut USING (book_id) LEFT JOIN kept USING (book_id)
