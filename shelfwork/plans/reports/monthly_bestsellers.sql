SELECT sale_month, language,
       row_number() OVER (
           PARTITION BY sale_month, language ORDER BY copies DESC, book_id)::INTEGER AS pos,
       book_id, title, copies
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, language, book_id, title,
           count(*) AS copies
    FROM sold_copies JOIN editions USING (isbn) JOIN books ON books.id = book_id
    WHERE sale_date IS NOT NULL AND language IS NOT NULL
    GROUP BY ALL
)
QUALIFY pos <= 10
