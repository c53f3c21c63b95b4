-- uses: author_books
SELECT sum(s.price)::DOUBLE AS revenue
FROM sold_copies s JOIN editions USING (isbn) WHERE book_id IN (FROM author_books)
