WITH listed (table_name, texts) AS (
    SELECT 'books', [id::VARCHAR, title, publication_date::VARCHAR] FROM books
    UNION ALL SELECT 'book_authors', [id::VARCHAR, book_id::VARCHAR, author_name] FROM book_authors
    UNION ALL SELECT 'editions',
        [isbn, book_id::VARCHAR, editorial_name, editor_name, language, price::VARCHAR, info]
    FROM editions
    UNION ALL SELECT 'discounts',
        [id::VARCHAR, isbn, discount::VARCHAR, start_date::VARCHAR, end_date::VARCHAR]
    FROM discounts
    UNION ALL SELECT 'store_users', [id::VARCHAR, name, nick, card, expenses::VARCHAR]
    FROM store_users
    UNION ALL SELECT 'sold_copies',
        [id::VARCHAR, invoiceid::VARCHAR, user_id::VARCHAR, isbn, price::VARCHAR,
         discount_id::VARCHAR, payment_method::VARCHAR, sale_date::VARCHAR]
    FROM sold_copies
    UNION ALL SELECT 'scores', [seq::VARCHAR, isbn, title, score::VARCHAR, book_id::VARCHAR]
    FROM scores
)
SELECT table_name, texts[1] AS row_key,
       array_to_string([
           coalesce(replace(replace(replace(replace(replace(replace(replace(
               value, '\', '\\'), chr(8), '\b'), chr(9), '\t'), chr(10), '\n'), chr(11), '\v'),
               chr(12), '\f'), chr(13), '\r'), '\N')
           FOR value IN texts
       ], chr(9)) AS line
FROM listed
