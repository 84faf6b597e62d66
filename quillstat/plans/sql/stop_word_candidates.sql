-- Words that at least half of a language's books have.
-- uses: word_count, book_facts
WITH rates AS (
  SELECT lang, words, count / sum(count) OVER (PARTITION BY book_id) AS rate,
    count(DISTINCT book_id) OVER (PARTITION BY lang) AS books
  FROM word_count JOIN book_facts USING (book_id) WHERE lang IS NOT NULL
)
SELECT lang, words, count(*) AS n_books, count(*) / books AS book_share,
  sum(rate) / books AS mean_rate,
  EXISTS (FROM stop_words s WHERE s.lang = rates.lang AND s.word || ' ' = rates.words) AS listed
FROM rates WHERE books >= 5 GROUP BY lang, words, books HAVING 2 * count(*) >= books
