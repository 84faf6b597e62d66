-- The chunks of each line, empty ones included.
-- uses: replace_em_dash
SELECT book_id, line_no, generate_subscripts(chunks, 1)::INT AS chunk_no, unnest(chunks) AS words
FROM (
  SELECT *, string_split(regexp_replace(value, '[\r\n]', ' ', 'g'), ' ') AS chunks
  FROM replace_em_dash
)
