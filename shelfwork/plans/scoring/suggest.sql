-- uses: author_shelves
SELECT seq AS seed_seq, row_number() OVER (PARTITION BY seq ORDER BY name, a.title)::INTEGER AS pos,
       name, a.title
FROM scores JOIN author_shelves a USING (book_id)
WHERE score = 100
