SELECT * REPLACE (
    CASE WHEN format LIKE 'Libro de %' THEN 'Libro de bolsillo'
         WHEN format = 'Turtleback' THEN 'Tapa dura' ELSE format END AS format)
FROM books_raw
