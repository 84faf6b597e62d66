-- Each book's ten words of highest TF-IDF.
-- uses: word_count
WITH weighted AS (
  SELECT *, count(*) OVER (PARTITION BY words) AS n_books,
    sum(count) OVER (PARTITION BY book_id) AS n,
    count * ln((SELECT count(DISTINCT book_id) FROM word_count) / n_books) AS weight
  FROM word_count
)
SELECT book_id,
  row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 9) DESC, words)::INT AS rank,
  words, count, n_books, weight / n AS score
FROM weighted QUALIFY rank <= 10
