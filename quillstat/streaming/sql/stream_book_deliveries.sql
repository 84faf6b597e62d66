-- Each book's lines between pauses of over thirty minutes.
-- uses: feed_lines
WITH paused AS (
  SELECT *, epoch_us(read_at) - lag(epoch_us(read_at)) OVER (PARTITION BY book_id ORDER BY read_at)
    AS pause
  FROM feed_lines
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY book_id ORDER BY read_at)
    AS delivery
  FROM paused
)
SELECT book_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_lines,
  min(line_no) AS first_line, max(line_no) AS last_line,
  n_lines <= last_line - first_line AS has_holes
FROM numbered GROUP BY book_id, delivery
