-- uses: clean_catalog, catalog_matches, listed_prices
WITH sold AS (SELECT rtrim(isbn, ' ') AS isbn, count(*) AS n FROM sales_raw GROUP BY 1),
mentioned AS (
    SELECT isbn FROM clean_catalog UNION SELECT isbn FROM listed_prices UNION SELECT isbn FROM sold
), judged AS (
    SELECT isbn,
           CASE WHEN NOT EXISTS (FROM clean_catalog c WHERE c.isbn = m.isbn) THEN 'not_in_catalog'
                WHEN NOT EXISTS (FROM clean_catalog c WHERE c.isbn = m.isbn
                                 AND book_name IS NOT NULL AND publication_date IS NOT NULL)
                    THEN 'incomplete'
                WHEN NOT EXISTS (FROM catalog_matches c WHERE c.isbn = m.isbn) THEN 'no_book'
                WHEN NOT EXISTS (FROM listed_prices p WHERE p.isbn = m.isbn) THEN 'unlisted'
           END AS reason
    FROM mentioned m
)
SELECT isbn, reason, coalesce(n, 0) AS sales_rows
FROM judged LEFT JOIN sold USING (isbn)
WHERE isbn IS NOT NULL AND reason IS NOT NULL
