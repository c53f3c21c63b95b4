SELECT language, count(id) AS copies, count(user_id) AS registered_copies,
       count(DISTINCT user_id) AS buyers, sum(s.price)::DOUBLE AS revenue
FROM editions LEFT JOIN sold_copies s USING (isbn)
GROUP BY language
