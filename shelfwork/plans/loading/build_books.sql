-- uses: clean_catalog
SELECT row_number() OVER (ORDER BY isbn NULLS FIRST) AS id, isbn,
       min(book_name) AS title, min(publication_date) AS publication_date
FROM clean_catalog
GROUP BY isbn
