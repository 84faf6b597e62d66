-- The lower-case chunks of each line.
-- uses: feed_lines
SELECT book_id, line_no, generate_subscripts(chunks, 1) AS chunk_no, unnest(chunks) AS chunk
FROM (SELECT *, regexp_extract_all(lower(value), '[^ —\r\n]+') AS chunks FROM feed_lines)
