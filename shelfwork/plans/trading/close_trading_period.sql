-- uses: judged_feed, basket_lines
WITH sales AS (
    SELECT user_id, price
    FROM sold_copies ANTI JOIN (FROM store_requests WHERE command = 'buy del') USING (invoiceid)
    UNION ALL SELECT user_id, price FROM judged_feed WHERE reason IS NULL
    UNION ALL SELECT user_id, price FROM basket_lines WHERE reason IS NULL
)
SELECT id, count(user_id) AS copies,
       if(count(user_id) > 0, sum(price), u.expenses)::DOUBLE AS expenses
FROM store_users u LEFT JOIN sales ON user_id = id
GROUP BY id, u.expenses
