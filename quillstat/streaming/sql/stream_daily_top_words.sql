-- The twenty most frequent words of each UTC day.
-- uses: clean_tokens
WITH counts AS (
  SELECT to_timestamp(floor(epoch(read_at) / 86400) * 86400) AS day_start, words, count(*) AS count
  FROM clean_tokens JOIN feed_lines USING (book_id, line_no) GROUP BY ALL
)
SELECT day_start,
  row_number() OVER (PARTITION BY day_start ORDER BY count DESC, words)::INT AS rank, words, count
FROM counts QUALIFY rank <= 20
