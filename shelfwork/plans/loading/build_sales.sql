-- uses: past_sales
SELECT row_number() OVER (ORDER BY invoiceid NULLS FIRST, user_id NULLS FIRST, isbn,
                                   sale_date NULLS FIRST, price NULLS FIRST) AS id,
       invoiceid, user_id, isbn, price::DOUBLE AS price, NULL::BIGINT AS discount_id,
       0 AS payment_method, sale_date
FROM past_sales
