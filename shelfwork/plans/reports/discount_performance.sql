WITH periods AS (
    SELECT *, end_date - start_date + 1 AS days FROM discounts WHERE start_date <= end_date
), falling_under AS (
    SELECT p.id, sale_date, price, discount_id FROM periods p JOIN sold_copies USING (isbn)
    UNION ALL
    SELECT p.id, sale_date, price, discount_id FROM periods p, sold_copies WHERE p.isbn IS NULL
), placed AS (
    SELECT *, sale_date BETWEEN start_date AND end_date AS is_during,
           start_date - sale_date BETWEEN 1 AND days AS is_before
    FROM periods LEFT JOIN falling_under USING (id)
)
SELECT id, days, count(*) FILTER (is_during) AS copies,
       count(*) FILTER (is_during AND discount_id = id) AS used,
       (sum(price) FILTER (is_during))::DOUBLE AS revenue,
       count(*) FILTER (is_before) AS copies_before,
       (sum(price) FILTER (is_before))::DOUBLE AS revenue_before
FROM placed
GROUP BY id, days
