-- The profile of each author's books together.
-- uses: feed_books, book_facts, clean_tokens
SELECT author_name, count(DISTINCT book_id) AS n_books,
  count(words) AS total_words,
  count(DISTINCT words) AS distinct_words,
  count(*) FILTER (length(words) > 7) AS complex_words,
  coalesce(sum(length(words)), 0)::BIGINT AS total_chars,
  nullif(count(*) FILTER (length(words) <= 7), 0) AS small_words,
  nullif(count(*) FILTER (length(words) BETWEEN 8 AND 14), 0) AS medium_words,
  nullif(count(*) FILTER (length(words) > 14), 0) AS large_words,
  0.4e0 * (total_words / nullif(distinct_words, 0) + 100 * complex_words / total_words)
    AS fog_index,
  5.8e0 * total_chars / nullif(total_words, 0) - 29.6e0 * total_words / distinct_words - 16
    AS coleman_liau_index,
  sqrt(30 * complex_words / nullif(distinct_words, 0)) + 3 AS smog_grade
FROM feed_books JOIN book_facts USING (book_id) LEFT JOIN clean_tokens USING (book_id)
WHERE author_name IS NOT NULL GROUP BY author_name
