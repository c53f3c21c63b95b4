SELECT s.id, s.isbn, discount_id, sale_date, price::DOUBLE AS price,
       CASE WHEN d.id IS NULL THEN 'unknown_discount'
            WHEN d.isbn IS NOT NULL AND s.isbn IS DISTINCT FROM d.isbn THEN 'other_isbn'
            WHEN sale_date IS NULL THEN 'undated'
            WHEN sale_date < start_date OR sale_date > end_date THEN 'outside_period'
       END AS finding
FROM sold_copies s LEFT JOIN discounts d ON d.id = discount_id
WHERE discount_id IS NOT NULL AND finding IS NOT NULL
