WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part, quality, toxic,
           if(len(words) < 100, 'A', '')
               || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
               || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
               || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
               || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), applied AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM verdicts, steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
           count(*) FILTER (fails AND NOT is_gone) AS removed,
           count(*) FILTER (fails AND is_gone) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM applied
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
