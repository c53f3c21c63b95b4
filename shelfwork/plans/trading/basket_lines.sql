-- uses: request_lines
WITH judged AS (
    SELECT seq, pos, user_id, r.isbn, price,
           CASE WHEN pos = 0 THEN 'incomplete' WHEN user_id IS NULL THEN 'unknown_user'
                WHEN e.isbn IS NULL THEN 'unknown_isbn' END AS reason
    FROM request_lines r
    LEFT JOIN (SELECT nick, min(id) AS user_id FROM store_users GROUP BY nick) USING (nick)
    LEFT JOIN editions e ON e.isbn = r.isbn
    WHERE command = 'buy add'
)
SELECT seq, pos,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM sold_copies)
           + row_number() OVER (PARTITION BY reason ORDER BY seq, pos) END AS id,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(invoiceid), 0) FROM sold_copies)
           + dense_rank() OVER (PARTITION BY reason ORDER BY seq) END AS invoiceid,
       user_id, isbn, if(reason IS NULL, price, NULL) AS price, reason
FROM judged
