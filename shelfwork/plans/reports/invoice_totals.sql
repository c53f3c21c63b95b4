SELECT invoiceid, first(user_id ORDER BY id) AS user_id,
       first(payment_method ORDER BY id) AS payment_method,
       first(sale_date ORDER BY id) AS sale_date, count(*) AS copies, count(DISTINCT isbn) AS isbns,
       count(*) - count(price) AS unpriced, count(discount_id) AS discounted,
       sum(price)::DOUBLE AS total
FROM sold_copies
WHERE invoiceid IS NOT NULL
GROUP BY invoiceid
