WITH b AS (
    SELECT id, CASE WHEN length(title) > 512 THEN 'too_long' END AS reason FROM books
), c AS (
    SELECT c.id,
           CASE WHEN author_name IS NULL THEN 'missing'
                WHEN length(author_name) > 256 THEN 'too_long'
                WHEN book_id IS NOT NULL AND b.id IS NULL THEN 'dangling'
                WHEN b.reason IS NOT NULL THEN 'dependent' END AS reason
    FROM book_authors c LEFT JOIN b ON b.id = book_id
), e AS (
    SELECT isbn,
           CASE WHEN length(isbn) > 13 OR length(editorial_name) > 256 OR length(editor_name) > 256
                     OR length(language) > 20 OR length(info) > 1024 THEN 'too_long'
                WHEN book_id IS NOT NULL AND b.id IS NULL THEN 'dangling'
                WHEN b.reason IS NOT NULL THEN 'dependent' END AS reason
    FROM editions LEFT JOIN b ON b.id = book_id
), d AS (
    SELECT id,
           CASE WHEN length(d.isbn) > 13 THEN 'too_long'
                WHEN d.isbn IS NOT NULL AND e.isbn IS NULL THEN 'dangling'
                WHEN e.reason IS NOT NULL THEN 'dependent' END AS reason
    FROM discounts d LEFT JOIN e ON e.isbn = d.isbn
), u AS (
    SELECT id,
           CASE WHEN length(name) > 128 OR length(nick) > 128 OR length(card) > 19
                THEN 'too_long' END AS reason
    FROM store_users
), s AS (
    SELECT s.id,
           CASE WHEN length(s.isbn) > 13 THEN 'too_long'
                WHEN s.isbn IS NOT NULL AND e.isbn IS NULL
                     OR user_id IS NOT NULL AND u.id IS NULL
                     OR discount_id IS NOT NULL AND d.id IS NULL
                     OR payment_method NOT IN (0, 1, 2) THEN 'dangling'
                WHEN coalesce(e.reason, u.reason, d.reason) IS NOT NULL THEN 'dependent'
           END AS reason
    FROM sold_copies s
    LEFT JOIN e ON e.isbn = s.isbn
    LEFT JOIN u ON u.id = user_id
    LEFT JOIN d ON d.id = discount_id
)
SELECT * FROM (
    SELECT 'books' AS table_name, id::VARCHAR AS row_key, reason FROM b
    UNION ALL SELECT 'book_authors', id::VARCHAR, reason FROM c
    UNION ALL SELECT 'editions', isbn, reason FROM e
    UNION ALL SELECT 'discounts', id::VARCHAR, reason FROM d
    UNION ALL SELECT 'store_users', id::VARCHAR, reason FROM u
    UNION ALL SELECT 'sold_copies', id::VARCHAR, reason FROM s
)
WHERE reason IS NOT NULL
