SELECT title, count(*) AS seeds, count(DISTINCT score) AS distinct_scores,
       sum(same_score)::BIGINT AS matches,
       (sum(same_score) FILTER (is_first))::BIGINT AS matched_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY score) AS same_score,
           seq = min(seq) OVER (PARTITION BY title, score) AS is_first
    FROM scores
)
GROUP BY title
