-- The last piece of each chunk that is no stop word, with a trailing space.
-- uses: line_pieces
SELECT book_id, line_no,
  row_number() OVER (PARTITION BY book_id, line_no ORDER BY chunk_no)::INT AS token_no,
  arg_max(piece, piece_no) || ' ' AS words
FROM line_pieces WHERE NOT is_stop
GROUP BY book_id, line_no, chunk_no
