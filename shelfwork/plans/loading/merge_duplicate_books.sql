WITH author_sets AS (
    SELECT book_id AS id, list_sort(list(DISTINCT author_name)) AS authors
    FROM book_authors WHERE author_name IS NOT NULL GROUP BY book_id
)
SELECT id AS book_id, min(id) OVER same AS kept_id,
       min(publication_date) OVER same AS publication_date,
       (sum(coalesce(e.n, 0)) OVER same)::BIGINT AS num_editions,
       (sum(coalesce(s.n, 0)) OVER same)::BIGINT AS num_scores
FROM books
LEFT JOIN author_sets USING (id)
LEFT JOIN (SELECT book_id AS id, count(*) AS n FROM editions GROUP BY book_id) e USING (id)
LEFT JOIN (SELECT book_id AS id, count(*) AS n FROM scores GROUP BY book_id) s USING (id)
WINDOW same AS (PARTITION BY title, authors, if(authors IS NULL, id, NULL))
