SELECT count(DISTINCT user_id) AS buyers
FROM sold_copies JOIN editions USING (isbn) WHERE language = 'Inglés'
