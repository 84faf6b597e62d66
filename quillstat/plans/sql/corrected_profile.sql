-- Profiles over all pieces that are no stop words, without links and trailing spaces.
-- uses: feed_books, strip_urls, english_stop_words
WITH tokens AS (
  SELECT * FROM (SELECT book_id,
    unnest(regexp_extract_all(value, '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+')) AS words
    FROM strip_urls)
  WHERE words NOT IN (SELECT word FROM english_stop_words)
)
SELECT book_id,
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
FROM feed_books LEFT JOIN tokens USING (book_id) GROUP BY book_id
