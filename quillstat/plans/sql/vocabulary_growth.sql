-- Each book's vocabulary after every hundred tokens and at its end.
-- uses: read_tokens
WITH marked AS (
  SELECT book_id, position, position = min(position) OVER (PARTITION BY book_id, words) AS is_new
  FROM read_tokens
), checkpoints AS (
  SELECT book_id, position AS tokens_read,
    count(*) FILTER (is_new) OVER (PARTITION BY book_id ORDER BY position) AS distinct_words
  FROM marked QUALIFY position % 100 = 0 OR position = max(position) OVER (PARTITION BY book_id)
)
SELECT *,
  distinct_words - lag(distinct_words, 1, 0) OVER (PARTITION BY book_id ORDER BY tokens_read)
    AS new_words
FROM checkpoints
