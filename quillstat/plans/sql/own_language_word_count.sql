-- Word counts per language, with each book's own stop list.
-- uses: line_pieces, book_facts
WITH pieces AS (
  SELECT line_pieces.*, if(lang IN (SELECT lang FROM stop_words), lang, 'en') AS stop_lang
  FROM line_pieces LEFT JOIN book_facts USING (book_id)
), tokens AS (
  SELECT stop_lang, book_id, arg_max(piece, piece_no) || ' ' AS words
  FROM pieces ANTI JOIN stop_words ON stop_lang = lang AND piece = word
  GROUP BY stop_lang, book_id, line_no, chunk_no
)
SELECT stop_lang, words, count(*) AS count, count(DISTINCT book_id) AS n_books FROM tokens
GROUP BY ALL
