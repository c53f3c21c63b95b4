WITH texts AS (
    SELECT sale_date AS date_text, trim(sale_date, ' ') AS bare, count(*) AS row_count
    FROM sales_raw GROUP BY ALL
), read AS (
    SELECT *,
           CASE WHEN bare LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d?') THEN try_cast(bare AS DATE)
                WHEN regexp_full_match(bare, '\d\d?-\d\d?-\d{4}')
                    THEN try_cast(regexp_replace(bare, '(.*)-(.*)-(.*)', '\3-\2-\1') AS DATE)
           END AS sale_date
    FROM texts
)
SELECT date_text,
       CASE WHEN date_text IS NULL THEN 'missing' WHEN sale_date IS NULL THEN 'malformed'
            WHEN strpos(bare, '-') = 5 THEN 'year_first' ELSE 'day_first' END AS date_form,
       sale_date, row_count
FROM read
