-- Each book's two hundred most frequent words, relative to the first.
-- uses: word_count
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY count DESC, words)::INT AS rank,
  words, count, count / max(count) OVER (PARTITION BY book_id) AS weight
FROM word_count QUALIFY rank <= 200
