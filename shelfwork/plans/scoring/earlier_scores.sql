SELECT r.seq, r.title, r.score, count(s.seq) AS records, avg(s.score) AS mean_score,
       arg_max(s.score, s.seq) AS latest_score
FROM (SELECT DISTINCT seq, title, score FROM store_requests WHERE command = 'score') r
LEFT JOIN scores s ON s.title = r.title
GROUP BY r.seq, r.title, r.score
