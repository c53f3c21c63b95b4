WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS buyers
    FROM (
        SELECT DISTINCT user_id, book_id FROM sold_copies JOIN editions USING (isbn)
        WHERE user_id IS NOT NULL
    )
    QUALIFY buyers >= 5
)
SELECT a.book_id AS first_id, b.book_id AS second_id, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM held a JOIN held b ON a.user_id = b.user_id AND a.book_id < b.book_id
GROUP BY a.book_id, a.buyers, b.book_id, b.buyers
HAVING similarity >= 0.25
