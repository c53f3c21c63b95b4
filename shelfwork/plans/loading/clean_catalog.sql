-- uses: canonicalize_authors
SELECT * REPLACE (
    CASE WHEN format LIKE 'Libro de %' THEN 'Libro de bolsillo'
         WHEN format = 'Turtleback' THEN 'Tapa dura' ELSE format END AS format,
    CASE WHEN publication_date = '0000-00-00' THEN DATE '2017-10-31'
         WHEN regexp_full_match(publication_date, ' *\d{4}-\d\d?-\d\d? *')
             AND publication_date NOT LIKE '%0000-%'
             THEN try_cast(publication_date AS DATE) END AS publication_date,
    rtrim(isbn, ' ') AS isbn)
FROM canonicalize_authors
WHERE author_name IS DISTINCT FROM 'Autor'
