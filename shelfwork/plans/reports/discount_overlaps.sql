SELECT * FROM (
    SELECT a.id AS first_id, b.id AS second_id, coalesce(a.isbn, b.isbn) AS isbn,
           greatest(a.start_date, b.start_date) AS start_date,
           least(a.end_date, b.end_date) AS end_date
    FROM discounts a
    JOIN discounts b ON a.id < b.id AND (a.isbn = b.isbn OR a.isbn IS NULL OR b.isbn IS NULL)
)
WHERE coalesce(start_date <= end_date, true)
