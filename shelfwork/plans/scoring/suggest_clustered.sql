-- uses: author_shelves
SELECT score, seq AS seed_seq, name, a.title
FROM scores JOIN author_shelves a USING (book_id)
WHERE score IN (31, 70)
