SELECT id FROM books
WHERE id IN (SELECT book_id FROM book_authors WHERE author_name = 'Ordano Velquez-Brumar')
