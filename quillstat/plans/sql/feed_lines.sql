-- Each line of the feed once.
SELECT DISTINCT book_id, line_no, value, read_at FROM book_lines
