-- The scores of each run of five hundred tokens.
-- uses: read_tokens
SELECT book_id, (position - 1) // 500 + 1 AS segment_no, min(line_no) AS first_line,
  max(line_no) AS last_line,
  count(*) AS total_words, count(DISTINCT words) AS distinct_words,
  0.4e0 * (total_words / distinct_words + 100 * count(*) FILTER (length(words) > 7) / total_words)
    AS fog_index,
  5.8e0 * avg(length(words)) - 29.6e0 * total_words / distinct_words - 16 AS coleman_liau_index,
  sqrt(30 * count(*) FILTER (length(words) > 7) / distinct_words) + 3 AS smog_grade
FROM read_tokens GROUP BY book_id, segment_no
