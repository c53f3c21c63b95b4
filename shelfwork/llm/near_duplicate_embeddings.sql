WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other_id FROM reachable r JOIN links l ON l.vec_id = r.other_id
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other_id) AS component_id, min(other_id) = vec_id AS kept
FROM reachable r GROUP BY vec_id
