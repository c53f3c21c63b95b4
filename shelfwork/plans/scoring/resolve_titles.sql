SELECT seq, title, book_id, isbn,
       CASE WHEN book_id IS NULL THEN 'no_book' WHEN isbn IS NULL THEN 'no_edition' END AS reason
FROM (SELECT DISTINCT seq, title FROM store_requests WHERE command = 'score')
LEFT JOIN (SELECT title, min(id) AS book_id FROM books GROUP BY title) USING (title)
LEFT JOIN (SELECT book_id, min(isbn) AS isbn FROM editions GROUP BY book_id) USING (book_id)
