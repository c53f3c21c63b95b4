SELECT isbn, count(*) AS copies, (sum(count(*)) OVER ())::BIGINT AS total_copies
FROM sold_copies
WHERE isbn IS NOT NULL
GROUP BY isbn
QUALIFY copies * 1000 >= total_copies
