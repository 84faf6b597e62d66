-- Lines, characters and words of each current text.
-- uses: corpus_lines, profile_refresh
SELECT text_url, count(*) AS n_lines, sum(length(value))::BIGINT AS n_chars, total_words,
  distinct_words
FROM corpus_lines JOIN profile_refresh USING (text_url) GROUP BY ALL
