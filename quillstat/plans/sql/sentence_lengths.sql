-- The lengths of each book's sentences in words.
-- uses: line_parts
WITH numbered AS (
  SELECT book_id, part, count(*) FILTER (regexp_matches(part, '[.!?][)\]_"''’”]*$')) OVER (
      PARTITION BY book_id ORDER BY line_no,
      part_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS sentence_no
  FROM line_parts
), sentences AS (
  SELECT book_id, sentence_no, count(*) AS size FROM numbered WHERE regexp_matches(part, '\p{L}')
  GROUP BY ALL
)
SELECT book_id, count(*) AS n_sentences, sum(size)::BIGINT AS n_words, avg(size) AS mean_words,
  median(size) AS median_words, max(size) AS max_words
FROM sentences GROUP BY ALL
