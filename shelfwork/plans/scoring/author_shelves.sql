SELECT DISTINCT seed.book_id, author_name AS name, title
FROM book_authors seed
JOIN book_authors other USING (author_name)
JOIN books ON books.id = other.book_id
