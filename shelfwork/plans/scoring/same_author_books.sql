-- uses: author_shelves
SELECT book_id AS seed_id, name, title FROM author_shelves WHERE book_id IN (SELECT id FROM books)
