-- Each author's word lengths beside the library's.
-- uses: clean_tokens, book_facts
WITH tokens AS (
  SELECT author_name, words, (length(words) - 1)::INT AS word_length
  FROM clean_tokens LEFT JOIN book_facts USING (book_id)
), library AS (
  SELECT word_length, count(*) / sum(count(*)) OVER () AS library_share FROM tokens
  GROUP BY word_length
)
SELECT author_name, word_length, count(*) AS count, count(DISTINCT words) AS distinct_words,
  count(*) / sum(count(*)) OVER (PARTITION BY author_name) AS share, library_share
FROM tokens JOIN library USING (word_length) WHERE author_name IS NOT NULL
GROUP BY author_name, word_length, library_share
