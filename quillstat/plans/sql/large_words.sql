-- The large words of each book.
-- uses: word_count
SELECT book_id, words, count FROM word_count WHERE length(words) > 14
