-- uses: catalog_matches, past_sales
SELECT name, sum(n)::BIGINT AS copies, sum(paid)::DOUBLE AS revenue
FROM (SELECT isbn, count(*) AS n, sum(price) AS paid FROM past_sales GROUP BY isbn)
JOIN (SELECT isbn, min(book_id) AS book_id FROM catalog_matches GROUP BY isbn) USING (isbn)
JOIN (SELECT DISTINCT book_id, author_name AS name FROM catalog_matches) USING (book_id)
WHERE name IS NOT NULL
GROUP BY name
