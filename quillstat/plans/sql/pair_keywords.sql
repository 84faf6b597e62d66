-- The ten most overused words of each side of a pair, out of its whole vocabulary.
-- uses: pair_sides, text_counts
WITH scored AS (
  SELECT url_a, url_b, side, own.words, own.count AS x, coalesce(other.count, 0) AS y,
    total_words AS n, other_size AS m, (x + y) / (n + m) AS p,
    2 * (x * ln(x / (n * p)) + y * ln(greatest(y, 1) / (m * p))) AS keyness
  FROM pair_sides JOIN text_counts own ON own.text_url = pair_sides.text_url
  LEFT JOIN text_counts other ON other.text_url = other_url AND other.words = own.words
)
SELECT url_a, url_b, side,
  row_number() OVER (PARTITION BY url_a, url_b, side ORDER BY round(keyness, 6) DESC, words)::INT
    AS rank,
  words, x AS count, y AS other_count, keyness
FROM scored WHERE x * m > y * n QUALIFY rank <= 10
