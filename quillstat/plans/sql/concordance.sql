-- Each use of a book's most frequent word between its neighbours.
-- uses: read_tokens, word_count
WITH keywords AS (
  SELECT book_id, words FROM word_count
  QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY count DESC, words) = 1
), contexts AS (
  SELECT book_id, line_no, token_no, words,
    coalesce(string_agg(words, '') OVER (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
      AS left_context,
    coalesce(string_agg(words, '') OVER (reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
      AS right_context
  FROM read_tokens WINDOW reading AS (PARTITION BY book_id ORDER BY position)
)
SELECT contexts.*, value
FROM contexts JOIN keywords USING (book_id, words) JOIN feed_lines USING (book_id, line_no)
