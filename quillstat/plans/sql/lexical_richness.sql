-- Measures of variety for each book.
-- uses: word_count
SELECT book_id, n::BIGINT AS total_words, count(*) AS distinct_words,
  count(*) FILTER (count = 1) AS once_words, count(*) FILTER (count = 2) AS twice_words,
  count(*) / n AS type_token_ratio,
  10000 * (sum(count * count) - n) / (n * n) AS yule_k,
  sum(count / n * log2(n / count)) AS entropy_bits
FROM (SELECT *, sum(count) OVER (PARTITION BY book_id) AS n FROM word_count)
GROUP BY book_id, n
