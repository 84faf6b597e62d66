-- Each book's frequency table.
-- uses: word_count
SELECT book_id, words, count FROM word_count
