SELECT book_id, count(*) AS records, avg(score) AS mean_score, median(score) AS median_score,
       arg_max(score, seq) AS latest_score, coalesce(max(sold), 0) AS copies,
       max(paid)::DOUBLE AS revenue
FROM scores
LEFT JOIN (
    SELECT book_id, count(*) AS sold, sum(s.price) AS paid
    FROM sold_copies s JOIN editions USING (isbn) GROUP BY book_id
) USING (book_id)
GROUP BY book_id
