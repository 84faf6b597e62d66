-- The books of the feed with their number of lines.
-- uses: feed_lines
SELECT book_id, count(*) AS n_lines FROM feed_lines GROUP BY ALL
