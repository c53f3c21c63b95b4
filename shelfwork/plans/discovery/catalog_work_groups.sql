-- uses: clean_catalog
WITH RECURSIVE keyed AS (
    SELECT DISTINCT isbn,
           [translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR text IN [book_name, author_name]] AS key
    FROM clean_catalog WHERE isbn IS NOT NULL
), links AS (
    SELECT DISTINCT a.isbn AS one, b.isbn AS other
    FROM keyed a JOIN keyed b ON a.key[1] = b.key[1] AND a.key[2] = b.key[2]
), reached(isbn, origin) AS (
    SELECT isbn, isbn FROM keyed ANTI JOIN links ON one = isbn AND other < isbn
    UNION
    SELECT other, origin FROM reached JOIN links ON one = isbn WHERE origin < other
)
SELECT isbn, min(origin) AS work_isbn, count(*) OVER (PARTITION BY min(origin)) AS work_size
FROM reached
GROUP BY isbn
