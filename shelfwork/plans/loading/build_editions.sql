-- uses: catalog_matches, listed_prices
SELECT isbn, min(book_id) AS book_id, min(editorial) AS editorial_name, min(language) AS language,
       min(price)::DOUBLE AS price, min(format) AS info
FROM catalog_matches
JOIN (SELECT isbn, min(price) AS price FROM listed_prices GROUP BY isbn) USING (isbn)
GROUP BY isbn
