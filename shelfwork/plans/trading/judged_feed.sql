-- uses: parsed_feed
SELECT invoiceid, user_id, f.isbn, sale_date, e.price AS list_price, d.id AS discount_id, discount,
       e.price::DECIMAL(28, 2) * (100 - coalesce(discount, 0)::BIGINT) * 0.01 AS price,
       CASE WHEN sale_date IS NULL THEN 'malformed' WHEN e.isbn IS NULL THEN 'unknown_isbn'
            WHEN u.id IS NULL THEN 'unknown_user' END AS reason
FROM parsed_feed f
LEFT JOIN editions e ON e.isbn = f.isbn
LEFT JOIN (FROM discounts QUALIFY id = min(id) OVER (PARTITION BY isbn)) d ON d.isbn = f.isbn
LEFT JOIN store_users u ON u.id = user_id
