SELECT feature, count(DISTINCT isbn) AS num_editions, count(id) AS copies,
       sum(price)::DOUBLE AS revenue
FROM (SELECT DISTINCT isbn, unnest(string_split(info, '_')) AS feature FROM editions)
LEFT JOIN sold_copies USING (isbn)
WHERE feature != ''
GROUP BY feature
