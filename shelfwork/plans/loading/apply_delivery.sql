-- uses: merge_catalog, listed_prices, parsed_feed
WITH priced AS (
    SELECT isbn, coalesce(offer, old_price) AS price,
           CASE WHEN is_new THEN 'inserted'
                WHEN coalesce(offer, old_price) IS DISTINCT FROM old_price THEN 'updated'
                ELSE 'kept' END AS status
    FROM (SELECT isbn, price AS old_price, false AS is_new FROM editions
          UNION ALL SELECT isbn, NULL, true FROM merge_catalog)
    LEFT JOIN (SELECT isbn, min(price) AS offer FROM listed_prices GROUP BY isbn) USING (isbn)
), buyers AS (
    SELECT id AS user_id FROM store_users
    UNION SELECT try_cast(uid AS BIGINT) FROM users_raw WHERE regexp_full_match(uid, ' *\d{1,18} *')
)
SELECT isbn, price::DOUBLE AS price, status, count(sale_date) AS copies,
       (sum(price::DECIMAL(28, 2) * (100 - coalesce(discount, 0)::BIGINT) * 0.01)
           FILTER (sale_date IS NOT NULL))::DOUBLE AS revenue
FROM priced
LEFT JOIN (FROM parsed_feed SEMI JOIN buyers USING (user_id)) USING (isbn)
LEFT JOIN (FROM discounts QUALIFY id = min(id) OVER (PARTITION BY isbn)) USING (isbn)
GROUP BY isbn, priced.price, status
