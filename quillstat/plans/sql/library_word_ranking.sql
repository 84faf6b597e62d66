-- All words by frequency, with the share of the text that they cover.
-- uses: word_count
SELECT *, row_number() OVER ranking AS rank,
  sum(count) OVER ranking / sum(count) OVER () AS covered_share
FROM (SELECT words, sum(count)::BIGINT AS count, count(*) AS n_books FROM word_count GROUP BY ALL)
WINDOW ranking AS (ORDER BY count DESC, words)
