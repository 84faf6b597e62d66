-- Lower-case lines with a space for each web link.
-- uses: lowercase
SELECT book_id, line_no,
  regexp_replace(value, 'https?://(www.)?[\pL\pN_]+\.[\pL\pN_]+(/[\pL\pN_]+)*/?', ' ', 'g')
    AS value,
  coalesce(len(regexp_extract_all(lowercase.value,
    'https?://(www.)?[\pL\pN_]+\.[\pL\pN_]+(/[\pL\pN_]+)*/?')), 0)::INT AS n_links
FROM lowercase
