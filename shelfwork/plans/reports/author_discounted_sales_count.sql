-- uses: author_books
SELECT count(discount_id) AS copies
FROM sold_copies JOIN editions USING (isbn) WHERE book_id IN (FROM author_books)
