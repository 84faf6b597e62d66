-- Burrows' Delta over the stop words for each compared pair.
-- uses: compared_pairs, english_stop_words
WITH counted AS (
  SELECT text_url, word, count(*) AS uses
  FROM (SELECT text_url,
    unnest(regexp_extract_all(lower(text), '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+')) AS word
    FROM current_texts)
  GROUP BY ALL
), grid AS (
  SELECT *, unnest((SELECT list(word) FROM english_stop_words)) AS word
  FROM (SELECT text_url, sum(uses) AS size FROM counted GROUP BY ALL)
), rates AS (
  SELECT text_url, word, coalesce(uses, 0) / size AS rate FROM grid
  LEFT JOIN counted USING (text_url, word)
), features AS (
  SELECT word, stddev_pop(rate) AS deviation FROM rates GROUP BY word HAVING min(rate) < max(rate)
), deltas AS (
  SELECT url_a, url_b, avg(abs(a.rate - b.rate) / deviation) AS delta
  FROM compared_pairs JOIN rates a ON a.text_url = url_a
  JOIN rates b ON b.text_url = url_b AND a.word = b.word
  JOIN features ON features.word = a.word GROUP BY ALL
)
SELECT url_a, url_b, (SELECT count(*) FROM features)::INT AS n_features, delta
FROM compared_pairs LEFT JOIN deltas USING (url_a, url_b)
