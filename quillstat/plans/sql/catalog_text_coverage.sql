-- Whether each known book has a text, and how complete its lines are.
-- uses: book_facts, current_texts, feed_lines
WITH fed AS (
  SELECT book_id, count(*) AS seen, max(line_no) - min(line_no) + 1 - count(*) AS unseen
  FROM feed_lines GROUP BY ALL
), fetched AS (
  SELECT text_url, count(*) AS attempts FROM book_downloads GROUP BY ALL
)
SELECT book_id, text_url,
  CASE WHEN book_facts.book_id IS NULL THEN 'not_in_catalog' WHEN text_url IS NULL THEN 'no_url'
    WHEN attempts IS NULL THEN 'never_fetched' WHEN text IS NULL THEN 'failed'
    WHEN text = '' THEN 'empty' ELSE 'ready' END AS status,
  coalesce(attempts, 0) AS n_downloads, coalesce(seen, 0) AS n_lines,
  coalesce(unseen, 0) AS missing_lines
FROM book_facts FULL JOIN fed USING (book_id)
LEFT JOIN fetched USING (text_url) LEFT JOIN current_texts USING (text_url)
