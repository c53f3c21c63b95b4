SELECT key_name, key_value, (seq - (seq % 100000 + 100000) % 100000) // 100000 AS block,
       count(*) AS n, string_agg(seq, ',' ORDER BY seq) AS row_ids
FROM (
    SELECT 'score' AS key_name, score::VARCHAR AS key_value, seq FROM scores
    UNION ALL SELECT 'title', title, seq FROM scores
)
GROUP BY ALL
