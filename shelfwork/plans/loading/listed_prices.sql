SELECT rtrim(isbn, ' ') AS isbn,
       CASE WHEN regexp_full_match(price, ' *\d{1,10}([.,]\d\d?)? *')
            THEN CAST(replace(price, ',', '.') AS DECIMAL(12, 2)) END AS price,
       prices_raw.price AS price_text
FROM prices_raw
WHERE prices_raw.isbn IS DISTINCT FROM 'ISBN'
