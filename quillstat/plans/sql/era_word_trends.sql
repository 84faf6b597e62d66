-- The rate of each common word in every fifty years of authors' births.
-- uses: clean_tokens, book_facts
WITH tokens AS (
  SELECT words, (floor(birth_year / 50) * 50)::INT AS era
  FROM clean_tokens JOIN book_facts USING (book_id) WHERE birth_year IS NOT NULL
), eras AS (
  SELECT era, count(*) AS size FROM tokens GROUP BY ALL
), grid AS (
  SELECT words, unnest((SELECT list(era) FROM eras)) AS era
  FROM (SELECT words FROM tokens GROUP BY words HAVING count(*) >= 20)
), rates AS (
  SELECT words, era, coalesce(uses, 0) AS count, 1e6 * coalesce(uses, 0) / size AS per_million
  FROM grid JOIN eras USING (era)
  LEFT JOIN (SELECT words, era, count(*) AS uses FROM tokens GROUP BY ALL) USING (words, era)
)
SELECT *, lag(per_million) OVER (PARTITION BY words ORDER BY era) AS previous_per_million FROM rates
