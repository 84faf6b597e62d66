-- Bigrams of five or more uses with their pointwise mutual information.
-- uses: read_tokens
WITH bigrams AS (
  SELECT previous AS first_word, words AS second_word, count(*) AS count,
    count(DISTINCT book_id) AS n_books
  FROM read_tokens WHERE previous IS NOT NULL GROUP BY ALL
)
SELECT *, log2(
    count * sum(count) OVER ()
    / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word))
  ) AS pmi
FROM bigrams QUALIFY count >= 5
