WITH catalog AS (SELECT * FROM books_raw WHERE author_name IS DISTINCT FROM 'Autor'),
prices AS (SELECT * FROM prices_raw WHERE isbn IS DISTINCT FROM 'ISBN'),
users AS (SELECT * FROM users_raw WHERE uid IS DISTINCT FROM 'uid'),
audited(table_name, column_name, form, texts) AS (
    SELECT 'books_raw', 'isbn', 'isbn', list(isbn) FROM catalog
    UNION ALL SELECT 'books_raw', 'publication_date', 'date', list(publication_date) FROM catalog
    UNION ALL SELECT 'prices_raw', 'isbn', 'isbn', list(isbn) FROM prices
    UNION ALL SELECT 'prices_raw', 'price', 'price', list(price) FROM prices
    UNION ALL SELECT 'users_raw', 'uid', 'id', list(uid) FROM users
    UNION ALL SELECT 'users_raw', 'expiration', 'date', list(expiration) FROM users
    UNION ALL SELECT 'sales_raw', 'invoiceid', 'id', list(invoiceid) FROM sales_raw
    UNION ALL SELECT 'sales_raw', 'user_id', 'id', list(user_id) FROM sales_raw
    UNION ALL SELECT 'sales_raw', 'isbn', 'isbn', list(isbn) FROM sales_raw
    UNION ALL SELECT 'sales_raw', 'sale_date', 'date', list(sale_date) FROM sales_raw
), counted AS (
    SELECT table_name, column_name, text IS NULL AS is_missing,
           CASE WHEN form = 'isbn' AND regexp_full_match(text, '(\d{13}|\d{9}[\dX]) *')
                    THEN rtrim(text, ' ')
                WHEN form = 'id' AND regexp_full_match(text, ' *\d{1,18} *')
                    THEN text::BIGINT::VARCHAR
                WHEN form = 'price' AND regexp_full_match(text, ' *\d{1,10}([.,]\d\d?)? *')
                    THEN replace(text, ',', '.')::DECIMAL(12, 2)::VARCHAR
                WHEN form = 'date' AND regexp_full_match(text, ' *\d{4}-\d\d?-\d\d? *')
                    AND text NOT LIKE '%0000-%' THEN try_cast(text AS DATE)::VARCHAR
           END AS typed,
           count(*) AS n
    FROM (SELECT table_name, column_name, form, unnest(texts) AS text FROM audited)
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       sum(if(is_missing, n, 0))::BIGINT AS missing,
       sum(if(NOT is_missing AND typed IS NULL, n, 0))::BIGINT AS malformed,
       count(typed) AS distinct_values,
       count(typed) FILTER (n > 1) AS repeated_values
FROM audited LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
