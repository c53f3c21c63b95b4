SELECT DISTINCT seq, title, score, if(score BETWEEN 1 AND 100, NULL, 'bad_score') AS reason
FROM store_requests WHERE command = 'score'
