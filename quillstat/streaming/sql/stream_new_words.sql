-- The earliest line of each word.
-- uses: clean_tokens
SELECT words, read_at AS first_read_at, book_id, line_no
FROM clean_tokens JOIN feed_lines USING (book_id, line_no)
QUALIFY row_number() OVER (PARTITION BY words ORDER BY read_at, book_id, line_no) = 1
