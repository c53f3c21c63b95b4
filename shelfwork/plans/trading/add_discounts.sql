-- uses: request_lines
WITH lines AS (
    SELECT seq, pos, isbn, discount,
           pos = 0 OR discount IS NULL OR start_date IS NULL OR end_date IS NULL AS is_incomplete,
           [if(regexp_full_match(day, ' *\d{4}-\d\d?-\d\d? *') AND day NOT LIKE '%0000-%',
               try_cast(day AS DATE), NULL) FOR day IN [start_date, end_date]] AS dates
    FROM request_lines WHERE command = 'sale'
), judged AS (
    SELECT lines.*,
           CASE WHEN is_incomplete THEN 'incomplete'
                WHEN dates[1] IS NULL OR dates[2] IS NULL THEN 'bad_date'
                WHEN e.isbn IS NULL THEN 'unknown_isbn' END AS reason
    FROM lines LEFT JOIN editions e ON e.isbn = lines.isbn
)
SELECT seq, pos,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM discounts)
           + row_number() OVER (PARTITION BY reason ORDER BY seq, pos) END AS id,
       isbn, discount, dates[1] AS start_date, dates[2] AS end_date, reason
FROM judged
