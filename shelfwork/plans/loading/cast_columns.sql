WITH forms AS (
    SELECT isbn, pages,
           CASE WHEN regexp_full_match(pages, ' *[+-]?\d+ *') THEN pages END AS whole,
           CASE WHEN regexp_full_match(pages, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(pages AS DOUBLE) END AS number
    FROM books_raw
), typed AS (
    SELECT isbn, pages, try_cast(whole AS INTEGER) AS pages_int,
           try_cast(whole AS BIGINT) AS pages_llng, if(isfinite(number), number, NULL) AS pages_dbl
    FROM forms
)
SELECT isbn, pages_int, pages_llng, pages_dbl,
       CASE WHEN pages IS NOT NULL THEN nullif(concat_ws(',',
           if(pages_int IS NULL, 'INT', NULL), if(pages_llng IS NULL, 'LLNG', NULL),
           if(pages_dbl IS NULL, 'DBL', NULL)), '') END AS failed
FROM typed
