WITH RECURSIVE credits AS (
    SELECT DISTINCT book_id, author_name FROM book_authors WHERE book_id IN (SELECT id FROM books)
), search(book_id, hops, via_book_id) USING KEY (book_id) AS (
    SELECT id, 0, NULL::BIGINT FROM books WHERE title = 'El faro de Quelmara'
    UNION ALL
    SELECT other.book_id, min(search.hops) + 1, min(search.book_id)
    FROM search
    JOIN credits own ON own.book_id = search.book_id
    JOIN credits other ON other.author_name = own.author_name
    WHERE other.book_id NOT IN (SELECT book_id FROM recurring.search)
    GROUP BY other.book_id
)
SELECT * FROM search
