-- Each side's scores at the size of the shorter text.
-- uses: pair_sides, text_counts
WITH thinned AS (
  SELECT url_a, url_b, side, least(total_words, other_size) AS m,
    complex_words * least(total_words, other_size) / total_words AS c,
    total_chars * least(total_words, other_size) / total_words AS l,
    sum(1 - pow(1 - least(total_words, other_size) / total_words, count)) AS v
  FROM pair_sides JOIN text_counts USING (text_url) GROUP BY ALL
)
SELECT url_a, url_b, side, m AS common_size, v AS expected_distinct,
  0.4e0 * (m / v + 100 * c / m) AS fog_index,
  5.8e0 * l / m - 29.6e0 * m / v - 16 AS coleman_liau_index,
  sqrt(30 * c / v) + 3 AS smog_grade
FROM thinned
