-- The books of each subject ranked by fog index.
-- uses: corpus_profile, book_facts
SELECT subject, book_id, fog_index,
  rank() OVER (PARTITION BY subject ORDER BY round(fog_index, 9)) AS rank,
  count(*) OVER (PARTITION BY subject) AS n_books,
  median(fog_index) OVER (PARTITION BY subject) AS median_fog
FROM (SELECT DISTINCT book_id, unnest(subjects) AS subject FROM book_facts)
JOIN corpus_profile USING (book_id)
WHERE subject IS NOT NULL AND total_words > 0
