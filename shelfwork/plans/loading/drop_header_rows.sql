SELECT * FROM books_raw WHERE author_name IS DISTINCT FROM 'Autor'
