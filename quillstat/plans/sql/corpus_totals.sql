-- Each book's totals and their ratios.
-- uses: corpus_profile
SELECT book_id, total_words, distinct_words, complex_words, total_chars,
  total_words / nullif(distinct_words, 0) AS uses_per_word,
  total_chars / nullif(total_words, 0) AS mean_length,
  100 * complex_words / nullif(total_words, 0) AS complex_percent
FROM corpus_profile
