-- uses: validate_scores, resolve_titles
SELECT seq, if(reason IS NULL, isbn, NULL) AS isbn, title, score,
       if(reason IS NULL, book_id, NULL) AS book_id, reason
FROM (
    SELECT seq, isbn, v.title, score, book_id,
           if(seq IN (SELECT seq FROM scores), 'seen', coalesce(v.reason, r.reason)) AS reason
    FROM validate_scores v JOIN resolve_titles r USING (seq)
)
