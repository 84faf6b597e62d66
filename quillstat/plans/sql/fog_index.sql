-- Each book's fog variant.
-- uses: corpus_profile
SELECT book_id, fog_index FROM corpus_profile
