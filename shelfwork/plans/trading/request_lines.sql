SELECT *, rtrim(isbns[pos], ' ') AS isbn
FROM (
    SELECT *, unnest(if(len(isbns) > 0, generate_series(1, len(isbns)), [0]))::INTEGER AS pos
    FROM (SELECT DISTINCT ON (seq) * FROM store_requests)
)
