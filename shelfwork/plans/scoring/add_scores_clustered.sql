-- uses: add_scores
SELECT score, count(*) AS records, count(*) FILTER (is_added) AS added,
       count(DISTINCT book_id) AS books, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT seq, score, book_id, false AS is_added FROM scores
    UNION ALL SELECT seq, score, book_id, true FROM add_scores WHERE reason IS NULL
)
GROUP BY score
