-- The published readability formulas for each book.
-- uses: sentence_lengths
WITH dictionary AS (
  SELECT word, len([p FOR p IN phones IF regexp_matches(p, '[0-9]$')]) AS syllables
  FROM pronunciations QUALIFY variant_no = min(variant_no) OVER (PARTITION BY word)
), spelled AS (
  SELECT book_id, regexp_replace(part, '\PL', '', 'g') AS letters FROM line_parts
), totals AS (
  SELECT book_id, sum(length(letters))::BIGINT AS n_letters,
    count(*) FILTER (coalesce(syllables, len(regexp_extract_all(lower(letters), '[aeiouy]+'))) >= 3)
      AS n_polysyllables
  FROM spelled LEFT JOIN dictionary ON word = lower(letters) WHERE letters <> '' GROUP BY ALL
)
SELECT book_id, n_sentences, n_words, n_letters, n_polysyllables,
  0.4e0 * (n_words / n_sentences + 100 * n_polysyllables / n_words) AS fog_index,
  5.88e0 * n_letters / n_words - 29.6e0 * n_sentences / n_words - 15.8e0 AS coleman_liau_index,
  1.043e0 * sqrt(30 * n_polysyllables / n_sentences) + 3.1291e0 AS smog_grade
FROM sentence_lengths JOIN totals USING (book_id)
