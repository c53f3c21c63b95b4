SELECT (3 - grouping(sale_year) - grouping(language) - grouping(payment))::INTEGER AS depth,
       sale_year, language, payment, count(*) AS copies, count(user_id) AS registered_copies,
       count(DISTINCT user_id) AS buyers, sum(price)::DOUBLE AS revenue
FROM (
    SELECT year(sale_date)::INTEGER AS sale_year, language, user_id, s.price,
           CASE payment_method WHEN 0 THEN 'Credit Card' WHEN 1 THEN 'Cash'
                               WHEN 2 THEN 'Bitcoin' END AS payment
    FROM sold_copies s LEFT JOIN editions USING (isbn)
)
GROUP BY ROLLUP (sale_year, language, payment)
HAVING count(*) > 0
