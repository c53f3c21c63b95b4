-- uses: judged_feed
SELECT * EXCLUDE (reason) REPLACE (list_price::DOUBLE AS list_price, price::DOUBLE AS price)
FROM judged_feed
WHERE sale_date IS NOT NULL
