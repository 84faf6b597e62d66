-- Whether each search's first hit is the author's and has a text.
-- uses: latest_answers
SELECT request_id, slot, tier, response_id, author_name, text_url, valid FROM latest_answers
