-- Each book's frequency table.
-- uses: clean_tokens
SELECT book_id, words, count(*) AS count,
  CASE WHEN length(words) <= 7 THEN 'Small' WHEN length(words) <= 14 THEN 'medium'
    ELSE 'Large' END AS length_class
FROM clean_tokens GROUP BY book_id, words
