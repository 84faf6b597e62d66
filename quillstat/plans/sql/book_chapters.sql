-- The parts of each current text.
-- uses: corpus_lines, english_stop_words
WITH fronts AS (
  SELECT text_url, coalesce(min(line_no) FILTER (value = '=== TEXT BEGINS ==='), 0) AS front_end
  FROM corpus_lines GROUP BY text_url
), frames AS (
  SELECT text_url, front_end,
    min(line_no) FILTER (value = '=== TEXT ENDS ===' AND line_no > front_end) AS back_start
  FROM corpus_lines JOIN fronts USING (text_url) GROUP BY ALL
), placed AS (
  SELECT text_url, line_no, value,
    CASE WHEN line_no <= front_end THEN 'front' WHEN line_no >= back_start THEN 'back' END AS frame,
    if(frame IS NULL, max(line_no) FILTER (
      line_no > front_end AND regexp_full_match(value, '[A-Z]+ [0-9]+\.')
    ) OVER (PARTITION BY text_url ORDER BY line_no), NULL) AS chapter
  FROM corpus_lines JOIN frames USING (text_url)
), pieces AS (
  SELECT text_url, line_no, chunk_no,
    unnest(regexp_extract_all(chunk, '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+')) AS piece
  FROM (
    SELECT text_url, line_no, generate_subscripts(chunks, 1) AS chunk_no, unnest(chunks) AS chunk
    FROM (SELECT *, regexp_extract_all(lower(value), '[^ —]+') AS chunks FROM corpus_lines)
  )
), sizes AS (
  SELECT text_url, line_no, count(DISTINCT chunk_no) AS n_tokens
  FROM pieces WHERE piece NOT IN (SELECT word FROM english_stop_words) GROUP BY ALL
)
SELECT text_url, row_number() OVER (PARTITION BY text_url ORDER BY min(line_no)) AS part_no,
  coalesce(frame, if(chapter IS NULL, 'opening', 'chapter')) AS kind,
  min(value) FILTER (line_no = chapter) AS heading,
  min(line_no) AS first_line, max(line_no) AS last_line,
  coalesce(sum(n_tokens), 0)::BIGINT AS total_words
FROM placed LEFT JOIN sizes USING (text_url, line_no) GROUP BY text_url, frame, chapter
