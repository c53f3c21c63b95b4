WITH lines AS (
    SELECT regexp_replace(concat_ws(chr(9), invoiceid, user_id, isbn, sale_date),
                          '[\r\n]', ' ', 'g') AS line,
           regexp_extract_all(line, '[^ \t]+') AS tokens,
           len(tokens) = 4 AND regexp_full_match(tokens[1], '\d{1,18}')
               AND regexp_full_match(tokens[2], '\d{1,18}')
               AND regexp_full_match(tokens[4], '\d{4}-\d\d?-\d\d?') AND tokens[4] NOT LIKE '0000%'
               AND try_cast(tokens[4] AS DATE) IS NOT NULL AS is_record
    FROM sales_raw
)
SELECT line, if(is_record, try_cast(tokens[1] AS BIGINT), NULL) AS invoiceid,
       if(is_record, try_cast(tokens[2] AS BIGINT), NULL) AS user_id,
       if(is_record, tokens[3], NULL) AS isbn,
       if(is_record, try_cast(tokens[4] AS DATE), NULL) AS sale_date
FROM lines
