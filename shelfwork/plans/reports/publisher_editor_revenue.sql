SELECT 'publisher' AS role, editorial_name AS name, count(id) AS copies,
       sum(s.price)::DOUBLE AS revenue
FROM editions LEFT JOIN sold_copies s USING (isbn) GROUP BY editorial_name
UNION ALL
SELECT 'editor', editor_name, count(id), sum(s.price)::DOUBLE
FROM editions LEFT JOIN sold_copies s USING (isbn) GROUP BY editor_name
