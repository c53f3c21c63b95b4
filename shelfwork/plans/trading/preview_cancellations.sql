SELECT seq, s.* REPLACE (price::DOUBLE AS price)
FROM sold_copies s
JOIN (
    SELECT invoiceid, min(seq) AS seq FROM store_requests WHERE command = 'buy del' GROUP BY ALL
) c ON c.invoiceid = s.invoiceid
