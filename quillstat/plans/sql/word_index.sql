-- The lines of each book on which each word occurs.
-- uses: clean_tokens
SELECT words, book_id, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM clean_tokens GROUP BY ALL
