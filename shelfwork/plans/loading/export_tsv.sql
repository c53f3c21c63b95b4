WITH checked AS (
    SELECT *, regexp_matches(concat(isbn, editorial_name, editor_name, language, info),
                             '[\t\r\n]|[^\x{0}-\x{FF}]') AS is_unwritable
    FROM editions
)
SELECT isbn,
       CASE WHEN NOT is_unwritable THEN concat(
           isbn, chr(9), book_id, chr(9), editorial_name, chr(9), editor_name, chr(9), language,
           chr(9), price::DECIMAL(18, 6), chr(9), info) END AS line,
       CASE WHEN is_unwritable THEN 'unwritable' END AS reason
FROM checked
