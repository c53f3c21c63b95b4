-- uses: catalog_matches, build_authors
SELECT row_number() OVER (ORDER BY book_id, a.id) AS id, book_id, a.id AS author_id
FROM catalog_matches JOIN build_authors a ON a.name = author_name
GROUP BY book_id, a.id
