-- Requested authors without a book, and why.
-- uses: chosen_books
SELECT request_id, slot, first_name, last_name,
  CASE WHEN response_id IS NULL THEN 'no_response' WHEN NOT has_hit THEN 'no_hits'
    WHEN NOT by_author THEN 'other_author' ELSE 'no_text_url' END AS reason
FROM latest_answers ANTI JOIN chosen_books USING (request_id, slot) WHERE tier = 2
