WITH owned AS (
    SELECT DISTINCT user_id, book_id FROM sold_copies JOIN editions USING (isbn)
    WHERE user_id IS NOT NULL
), candidates AS (
    SELECT user_id, book_id, count(DISTINCT author_name) AS shared_authors
    FROM (SELECT DISTINCT user_id, author_name FROM owned JOIN book_authors USING (book_id))
    JOIN book_authors USING (author_name)
    ANTI JOIN owned USING (user_id, book_id)
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY best_score DESC NULLS LAST, shared_authors DESC, book_id)::INTEGER AS pos,
       book_id, title, best_score, shared_authors
FROM candidates
JOIN books ON id = book_id
LEFT JOIN (SELECT book_id, max(score) AS best_score FROM scores GROUP BY book_id) USING (book_id)
QUALIFY pos <= 5
