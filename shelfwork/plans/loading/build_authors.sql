-- uses: clean_catalog
SELECT row_number() OVER (ORDER BY author_name NULLS FIRST) AS id, author_name AS name
FROM clean_catalog
GROUP BY author_name
