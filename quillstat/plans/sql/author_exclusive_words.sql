-- Words of several books that are all by one author.
-- uses: word_count, book_facts
SELECT words, min(book_facts.author_name) AS author_name, sum(count)::BIGINT AS count,
  count(*) AS n_books
FROM word_count JOIN book_facts USING (book_id) WHERE book_facts.author_name IS NOT NULL
GROUP BY words HAVING count(DISTINCT book_facts.author_name) = 1 AND count(*) >= 2
