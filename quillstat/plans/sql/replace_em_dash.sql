-- Lower-case lines with spaces for em dashes.
-- uses: lowercase
SELECT book_id, line_no, replace(value, '—', ' ') AS value FROM lowercase
