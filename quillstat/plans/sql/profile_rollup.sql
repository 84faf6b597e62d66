-- Profiles by language and birth century, by each alone, and overall.
-- uses: feed_books, book_facts, clean_tokens
WITH books AS (
  SELECT book_id, lang, (floor(birth_year / 100) * 100)::INT AS century
  FROM feed_books LEFT JOIN book_facts USING (book_id)
), members AS (
  SELECT book_id, 'lang_century' AS level, lang, century FROM books
  UNION ALL SELECT book_id, 'lang', lang, NULL FROM books
  UNION ALL SELECT book_id, 'century', NULL, century FROM books
  UNION ALL SELECT book_id, 'all', NULL, NULL FROM books
)
SELECT level, lang, century, count(DISTINCT book_id) AS n_books,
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
FROM members LEFT JOIN clean_tokens USING (book_id) GROUP BY level, lang, century
