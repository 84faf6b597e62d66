-- Each book's Coleman-Liau variant.
-- uses: corpus_profile
SELECT book_id, coleman_liau_index FROM corpus_profile
