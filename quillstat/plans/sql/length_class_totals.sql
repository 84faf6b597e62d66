-- Each book's three length classes.
-- uses: length_class_shares
SELECT book_id, length_class, counts FROM length_class_shares
