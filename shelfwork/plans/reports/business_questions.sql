-- uses: author_books, publisher_discount_periods, users_never_bought
WITH sold AS (
    SELECT s.*, editorial_name, language, book_id IN (FROM author_books) AS by_author
    FROM sold_copies s LEFT JOIN editions USING (isbn)
), titled AS (
    SELECT language FROM editions JOIN books ON id = book_id WHERE title = 'El faro de Quelmara'
), counts(question, number) AS (
    SELECT '1a', count(*) FROM titled
    UNION ALL SELECT '1b', count(DISTINCT language) FROM titled
    UNION ALL SELECT '2', count(*) FROM sold WHERE by_author
    UNION ALL SELECT '3', count(discount_id) FROM sold WHERE by_author
    UNION ALL SELECT '5', count(user_id) FROM sold
    UNION ALL SELECT '6', count(DISTINCT user_id) FROM sold WHERE language = 'Inglés'
    UNION ALL SELECT '9', id FROM users_never_bought WHERE feature = 'Libro de bolsillo'
), amounts(question, amount) AS (
    SELECT '4a', sum(price)::DOUBLE FROM sold WHERE editorial_name = 'Ediciones Brumalia '
    UNION ALL SELECT '4b', sum(price)::DOUBLE FROM sold WHERE by_author
    UNION ALL SELECT '7', sum(price)::DOUBLE FROM sold WHERE language = 'Inglés'
)
SELECT * FROM counts
UNION ALL BY NAME SELECT * FROM amounts
UNION ALL BY NAME SELECT '8' AS question, * FROM publisher_discount_periods
