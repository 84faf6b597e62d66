-- Each book's SMOG variant.
-- uses: corpus_profile
SELECT book_id, smog_grade FROM corpus_profile
