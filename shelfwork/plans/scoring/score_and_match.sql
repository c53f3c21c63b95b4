-- uses: add_scores
WITH records AS (
    SELECT seq, title, score, false AS added FROM scores
    UNION ALL SELECT seq, title, score, true FROM add_scores WHERE reason IS NULL
)
SELECT seed.seq AS seed_seq, other.seq, other.title, score, other.added
FROM records seed JOIN records other USING (score)
WHERE seed.title = 'Tres inviernos en Ulvania'
