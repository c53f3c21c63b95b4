-- uses: clean_catalog, build_books
SELECT c.*, b.id AS book_id
FROM clean_catalog c
JOIN build_books b ON b.title = c.book_name AND b.publication_date = c.publication_date
