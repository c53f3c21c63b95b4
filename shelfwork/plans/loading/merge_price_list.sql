-- uses: listed_prices
SELECT isbn, e.price::DOUBLE AS old_price,
       CASE WHEN e.isbn IS NOT NULL THEN coalesce(offer, e.price) END::DOUBLE AS price,
       CASE WHEN e.isbn IS NULL THEN 'unknown'
            WHEN offer IS NOT NULL AND offer IS DISTINCT FROM e.price THEN 'updated'
            ELSE 'kept' END AS status
FROM editions e
FULL JOIN (
    SELECT isbn, min(price) AS offer FROM listed_prices WHERE isbn IS NOT NULL GROUP BY isbn
) USING (isbn)
