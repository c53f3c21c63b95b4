SELECT count(*) AS num_editions, count(DISTINCT language) AS num_languages
FROM editions JOIN books ON id = book_id WHERE title = 'El faro de Quelmara'
