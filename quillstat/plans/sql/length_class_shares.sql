-- Each book's three length classes with their shares.
-- uses: corpus_profile
SELECT book_id, length_class, counts, coalesce(counts, 0) / nullif(total_words, 0) AS share
FROM (
  SELECT book_id, total_words, unnest(['Small', 'medium', 'Large']) AS length_class,
    unnest([small_words, medium_words, large_words]) AS counts
  FROM corpus_profile
)
