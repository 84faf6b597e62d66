-- Tokens with their position in the book and the token before them.
-- uses: clean_tokens
SELECT *, row_number() OVER reading AS position, lag(words) OVER reading AS previous
FROM clean_tokens WINDOW reading AS (PARTITION BY book_id ORDER BY line_no, token_no)
