SELECT author_name, count(DISTINCT b.id) AS num_books, count(s.id) AS copies,
       count(s.discount_id) AS discounted_copies, sum(s.price)::DOUBLE AS revenue
FROM (SELECT DISTINCT author_name, book_id FROM book_authors WHERE author_name IS NOT NULL) a
LEFT JOIN books b ON b.id = a.book_id
LEFT JOIN editions e ON e.book_id = b.id
LEFT JOIN sold_copies s ON s.isbn = e.isbn
GROUP BY author_name
