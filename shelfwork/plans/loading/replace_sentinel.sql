SELECT * REPLACE (
    if(publication_date = '0000-00-00', '2017-10-31', publication_date) AS publication_date)
FROM books_raw
