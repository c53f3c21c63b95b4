WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS authors,
           count(*) OVER (PARTITION BY author_name) AS written
    FROM (
        SELECT DISTINCT book_id, author_name FROM book_authors
        WHERE author_name IS NOT NULL AND book_id IN (SELECT id FROM books)
    )
), bases AS (
    SELECT id AS book_id, count(seq) / greatest(sum(count(seq)) OVER (), 1) AS base
    FROM books LEFT JOIN scores ON book_id = id AND score = 100
    GROUP BY id
), walk(step, book_id, base, weight) AS (
    SELECT 0, book_id, base, base FROM bases
    UNION ALL
    SELECT step + 1, book_id, base, 0.15 * base + 0.85 * sum(received)
    FROM (
        SELECT step, book_id, base,
               coalesce(sum(weight / authors) OVER (PARTITION BY author_name) / written, weight)
                   AS received
        FROM walk LEFT JOIN links USING (book_id)
        WHERE step < 10
    )
    GROUP BY step, book_id, base
)
SELECT book_id, weight FROM walk WHERE step = 10
