SELECT title, count(isbn) AS num_editions, count(DISTINCT language) AS num_languages
FROM books LEFT JOIN editions ON book_id = id
GROUP BY title
