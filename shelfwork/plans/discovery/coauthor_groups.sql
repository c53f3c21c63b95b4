WITH RECURSIVE links AS (
    SELECT DISTINCT a.author_name AS one, b.author_name AS other
    FROM book_authors a JOIN book_authors b USING (book_id)
    WHERE one IS NOT NULL AND other IS NOT NULL
), reached(author_name, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = author_name WHERE origin < other
)
SELECT author_name, min(origin) AS group_name,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY author_name
