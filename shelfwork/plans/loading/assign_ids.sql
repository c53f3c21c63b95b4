SELECT row_number() OVER (ORDER BY invoiceid NULLS FIRST, user_id NULLS FIRST, isbn NULLS FIRST,
                                   sale_date NULLS FIRST) AS row_id, *
FROM sales_raw
