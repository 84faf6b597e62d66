-- Each author's twenty most frequent words, overall and per length class.
-- uses: word_count, book_facts
WITH pooled AS (
  SELECT author_name, words, length_class, sum(count)::BIGINT AS count
  FROM word_count JOIN book_facts USING (book_id) WHERE author_name IS NOT NULL GROUP BY ALL
)
SELECT author_name, section,
  row_number() OVER (PARTITION BY author_name, section ORDER BY count DESC, words)::INT AS rank,
  words, count
FROM (SELECT *, unnest(['all', length_class]) AS section FROM pooled)
QUALIFY rank <= 20
