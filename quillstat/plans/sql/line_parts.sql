-- The parts of each line between white space.
-- uses: feed_lines
SELECT book_id, line_no, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part
FROM (SELECT *, regexp_extract_all(value, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts FROM feed_lines)
