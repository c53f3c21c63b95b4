WITH keyed AS (
    SELECT author_name, count(*) AS row_count,
           array_to_string(list_sort([lower(word) FOR word IN regexp_extract_all(
               translate(author_name, 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunaeiouun'), '[A-Za-z]+'
           )]), ' ') AS name_key
    FROM books_raw WHERE author_name != 'Autor' GROUP BY author_name
)
SELECT author_name, name_key,
       first(author_name) OVER (PARTITION BY name_key ORDER BY row_count DESC, author_name)
           AS proposed_name,
       row_count
FROM keyed
WHERE name_key != ''
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
