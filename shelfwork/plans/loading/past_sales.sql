-- uses: listed_prices
SELECT try_cast(invoiceid AS BIGINT) AS invoiceid, try_cast(user_id AS BIGINT) AS user_id,
       p.isbn, p.price, try_cast(sale_date AS DATE) AS sale_date
FROM sales_raw s JOIN listed_prices p ON p.isbn = rtrim(s.isbn, ' ')
WHERE (s.invoiceid IS NULL OR regexp_full_match(s.invoiceid, ' *\d{1,18} *'))
  AND (s.user_id IS NULL OR regexp_full_match(s.user_id, ' *\d{1,18} *'))
  AND (s.sale_date IS NULL OR (regexp_full_match(s.sale_date, ' *\d{4}-\d\d?-\d\d? *')
       AND s.sale_date NOT LIKE '%0000-%' AND try_cast(s.sale_date AS DATE) IS NOT NULL))
