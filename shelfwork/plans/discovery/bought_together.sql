WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS total
    FROM (
        SELECT DISTINCT invoiceid, book_id FROM sold_copies JOIN editions USING (isbn)
        WHERE invoiceid IS NOT NULL
    )
)
SELECT a.book_id,
       row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id)::INTEGER AS pos,
       b.book_id AS other_id, count(*) AS invoices, count(*) / a.total AS confidence
FROM held a JOIN held b ON a.invoiceid = b.invoiceid AND a.book_id != b.book_id
GROUP BY a.book_id, a.total, b.book_id
HAVING count(*) >= 2
QUALIFY pos <= 5
