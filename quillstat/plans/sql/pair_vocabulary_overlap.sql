-- The shared vocabulary of each compared pair.
-- uses: compared_pairs, text_counts
WITH sizes AS (
  SELECT text_url, count(*) AS n_words, sqrt(sum(count * count)) AS norm FROM text_counts
  GROUP BY ALL
), common AS (
  SELECT url_a, url_b, count(*) AS shared, sum(a.count * b.count) AS product
  FROM compared_pairs JOIN text_counts a ON a.text_url = url_a
  JOIN text_counts b ON b.text_url = url_b AND b.words = a.words GROUP BY ALL
)
SELECT url_a, url_b, n_requests, coalesce(a.n_words, 0) AS distinct_a,
  coalesce(b.n_words, 0) AS distinct_b,
  coalesce(shared, 0) AS shared_words,
  shared_words / nullif(distinct_a + distinct_b - shared_words, 0) AS jaccard,
  coalesce(product, 0) / (a.norm * b.norm) AS cosine
FROM compared_pairs LEFT JOIN common USING (url_a, url_b)
LEFT JOIN sizes a ON a.text_url = url_a LEFT JOIN sizes b ON b.text_url = url_b
