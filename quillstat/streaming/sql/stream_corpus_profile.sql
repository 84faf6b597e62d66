-- Each book's lines, latest time and profile.
-- uses: corpus_profile
SELECT *
FROM (SELECT book_id, count(*) AS n_lines, max(read_at) AS last_read_at FROM feed_lines
  GROUP BY ALL)
JOIN corpus_profile USING (book_id)
