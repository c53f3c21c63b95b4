-- uses: clean_catalog, listed_prices
WITH offered AS (
    SELECT isbn, min(book_name) AS title, min(publication_date) AS publication_date,
           min(editorial) AS editorial_name, min(language) AS language, min(format) AS info
    FROM clean_catalog ANTI JOIN editions USING (isbn)
    GROUP BY isbn
), placed AS (
    SELECT *,
           (SELECT min(id) FROM books b
            WHERE b.title = o.title AND b.publication_date = o.publication_date) AS stored_id
    FROM offered o
    JOIN (SELECT isbn, min(price) AS price FROM listed_prices GROUP BY isbn) USING (isbn)
    WHERE title IS NOT NULL AND publication_date IS NOT NULL
)
SELECT isbn,
       coalesce(stored_id, (SELECT coalesce(max(id), 0) FROM books) + dense_rank() OVER (
           PARTITION BY stored_id IS NULL ORDER BY title, publication_date)) AS book_id,
       stored_id IS NULL AS new_book, title, publication_date, editorial_name, language,
       price::DOUBLE AS price, info
FROM placed
