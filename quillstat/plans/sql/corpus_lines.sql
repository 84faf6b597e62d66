-- The numbered lines of each current text.
-- uses: current_texts
SELECT text_url, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS value
FROM (
  SELECT text_url,
    string_split(regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10))
      AS lines
  FROM current_texts WHERE text <> ''
)
