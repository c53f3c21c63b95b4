-- uses: parsed_feed
WITH days AS (SELECT DISTINCT isbn, sale_date FROM parsed_feed),
offers AS (
    SELECT days.*, d.* EXCLUDE (isbn), 1 AS precedence FROM days JOIN discounts d USING (isbn)
    UNION ALL
    SELECT days.*, d.* EXCLUDE (isbn), 2 FROM days, discounts d WHERE d.isbn IS NULL
), chosen AS (
    SELECT isbn, sale_date, id AS discount_id, discount
    FROM offers
    WHERE sale_date BETWEEN coalesce(start_date, sale_date) AND coalesce(end_date, sale_date)
    QUALIFY 1 = row_number() OVER (PARTITION BY isbn, sale_date ORDER BY precedence, id)
)
SELECT invoiceid, user_id, isbn, sale_date, e.price::DOUBLE AS list_price, discount_id, discount,
       (e.price::DECIMAL(28, 2) * (100 - coalesce(discount, 0)::BIGINT) * 0.01)::DOUBLE AS price
FROM parsed_feed LEFT JOIN editions e USING (isbn) LEFT JOIN chosen USING (isbn, sale_date)
WHERE sale_date IS NOT NULL
