WITH keys(table_name, column_name, key) AS (
    SELECT 'books', 'id', id::VARCHAR FROM books
    UNION ALL SELECT 'book_authors', 'id', id FROM book_authors
    UNION ALL SELECT 'editions', 'isbn', isbn FROM editions
    UNION ALL SELECT 'discounts', 'id', id FROM discounts
    UNION ALL SELECT 'store_users', 'id', id FROM store_users
    UNION ALL SELECT 'sold_copies', 'id', id FROM sold_copies
), bad_keys AS (
    SELECT table_name FROM keys
    QUALIFY key IS NULL OR count(*) OVER (PARTITION BY table_name, key) > 1
), report(table_name, column_name, rule, violations) AS (
    SELECT name, if(name = 'editions', 'isbn', 'id'), 'primary_key',
           (SELECT count(*) FROM bad_keys WHERE table_name = name)
    FROM unnest(['books', 'book_authors', 'editions', 'discounts', 'store_users', 'sold_copies'])
        AS t(name)
    UNION ALL SELECT 'books', 'title', 'not_null', count(*) FROM books WHERE title IS NULL
    UNION ALL SELECT 'book_authors', 'book_id', 'not_null', count(*)
        FROM book_authors WHERE book_id IS NULL
    UNION ALL SELECT 'book_authors', 'author_name', 'not_null', count(*)
        FROM book_authors WHERE author_name IS NULL
    UNION ALL SELECT 'discounts', 'discount', 'not_null', count(*)
        FROM discounts WHERE discount IS NULL
    UNION ALL SELECT 'book_authors', 'book_id', 'foreign_key', count(book_id)
        FROM book_authors ANTI JOIN books ON books.id = book_id
    UNION ALL SELECT 'editions', 'book_id', 'foreign_key', count(book_id)
        FROM editions ANTI JOIN books ON books.id = book_id
    UNION ALL SELECT 'discounts', 'isbn', 'foreign_key', count(isbn)
        FROM discounts ANTI JOIN editions USING (isbn)
    UNION ALL SELECT 'sold_copies', 'isbn', 'foreign_key', count(isbn)
        FROM sold_copies ANTI JOIN editions USING (isbn)
    UNION ALL SELECT 'sold_copies', 'user_id', 'foreign_key', count(user_id)
        FROM sold_copies ANTI JOIN store_users u ON u.id = user_id
    UNION ALL SELECT 'sold_copies', 'discount_id', 'foreign_key', count(discount_id)
        FROM sold_copies ANTI JOIN discounts d ON d.id = discount_id
    UNION ALL SELECT 'sold_copies', 'payment_method', 'foreign_key', count(*)
        FROM sold_copies WHERE payment_method NOT IN (0, 1, 2)
    UNION ALL SELECT 'books', 'title', 'length', count(*) FROM books WHERE length(title) > 512
    UNION ALL SELECT 'book_authors', 'author_name', 'length', count(*)
        FROM book_authors WHERE length(author_name) > 256
    UNION ALL SELECT 'editions', 'editorial_name', 'length', count(*)
        FROM editions WHERE length(editorial_name) > 256
    UNION ALL SELECT 'editions', 'editor_name', 'length', count(*)
        FROM editions WHERE length(editor_name) > 256
    UNION ALL SELECT 'editions', 'language', 'length', count(*)
        FROM editions WHERE length(language) > 20
    UNION ALL SELECT 'editions', 'info', 'length', count(*) FROM editions WHERE length(info) > 1024
    UNION ALL SELECT 'editions', 'isbn', 'length', count(*) FROM editions WHERE length(isbn) > 13
    UNION ALL SELECT 'discounts', 'isbn', 'length', count(*) FROM discounts WHERE length(isbn) > 13
    UNION ALL SELECT 'sold_copies', 'isbn', 'length', count(*)
        FROM sold_copies WHERE length(isbn) > 13
    UNION ALL SELECT 'store_users', 'name', 'length', count(*)
        FROM store_users WHERE length(name) > 128
    UNION ALL SELECT 'store_users', 'nick', 'length', count(*)
        FROM store_users WHERE length(nick) > 128
    UNION ALL SELECT 'store_users', 'card', 'length', count(*)
        FROM store_users WHERE length(card) > 19
)
SELECT * FROM report
