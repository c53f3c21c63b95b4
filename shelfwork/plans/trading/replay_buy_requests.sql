-- uses: basket_lines
WITH added AS (
    SELECT seq, max(invoiceid) AS invoiceid, count(id) AS copies,
           sum(price)::DECIMAL(38, 4) AS amount
    FROM basket_lines GROUP BY seq
), invoices AS (
    SELECT * FROM added
    UNION ALL SELECT NULL, invoiceid, count(*), sum(price) FROM sold_copies GROUP BY invoiceid
), cancellations AS (
    SELECT DISTINCT seq, invoiceid FROM store_requests WHERE command = 'buy del'
), effective AS (
    SELECT c.seq, copies, amount
    FROM cancellations c JOIN invoices i USING (invoiceid)
    WHERE i.seq IS NULL OR i.seq < c.seq
    QUALIFY 1 = row_number() OVER (PARTITION BY invoiceid ORDER BY c.seq)
)
SELECT seq, invoiceid, if(copies > 0, 'added', 'rejected') AS status, copies,
       amount::DOUBLE AS amount
FROM added
UNION ALL
SELECT seq, invoiceid, if(copies > 0, 'deleted', 'no_invoice'), coalesce(copies, 0), amount::DOUBLE
FROM cancellations LEFT JOIN effective USING (seq)
