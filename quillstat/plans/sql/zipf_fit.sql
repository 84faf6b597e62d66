-- The regression of ln(count) on ln(rank) for each book.
-- uses: word_count
WITH ranked AS (
  SELECT book_id, count, count(*) OVER (PARTITION BY book_id) AS v,
    row_number() OVER (PARTITION BY book_id ORDER BY count DESC) AS rank
  FROM word_count
)
SELECT book_id, v AS distinct_words,
  if(min(count) = max(count), 0, regr_slope(ln(count), ln(rank))) AS slope,
  if(min(count) = max(count), ln(min(count)), regr_intercept(ln(count), ln(rank))) AS intercept,
  if(min(count) = max(count), NULL, regr_r2(ln(count), ln(rank))) AS r_squared,
  sum(count) FILTER (rank <= ceil(v / 100)) / sum(count) AS top_percent_share
FROM ranked WHERE v > 1 GROUP BY book_id, v
