-- The chosen books of requests in which both have a text.
-- uses: chosen_books, current_texts
SELECT chosen_books.*, download_id, length(text) AS n_chars
FROM chosen_books JOIN current_texts USING (text_url)
QUALIFY count(*) OVER (PARTITION BY request_id) = 2
