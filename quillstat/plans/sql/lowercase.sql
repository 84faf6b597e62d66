-- Each line in lower case.
-- uses: feed_lines
SELECT book_id, line_no, lower(value) AS value FROM feed_lines
