-- Whether each book's totals lie in the expected ranges.
-- uses: line_parts, corpus_profile
SELECT book_id, coalesce(n_parts, 0) AS raw_words, total_words,
  total_words > 0 AND total_words BETWEEN 0.4 * raw_words AND 0.6 * raw_words AS count_ok,
  total_words > 0 AND coalesce(small_words, 0) BETWEEN 0.7 * total_words
    AND 0.9 * total_words AS small_ok,
  total_words > 0 AND coalesce(medium_words, 0) BETWEEN 0.075 * total_words
    AND 0.2 * total_words AS medium_ok,
  total_words > 0 AND coalesce(large_words, 0) <= 0.05 * total_words AS large_ok,
  count_ok AND small_ok AND medium_ok AND large_ok AS passed
FROM corpus_profile
LEFT JOIN (SELECT book_id, count(*) AS n_parts FROM line_parts GROUP BY ALL) USING (book_id)
