WITH
rules(place, kind, pattern, shortest) AS (VALUES
    (0, 'assign', '(?i)(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 6),
    (1, 'access', '(AKIA[A-Z0-9]+)', 20),
    (2, 'hex', '([0-9a-f]+)', 24)
),
cut AS (
    SELECT doc_id, place, kind, shortest,
           unnest(regexp_split_to_array(text, pattern)) AS gap,
           unnest(regexp_extract_all(text, pattern)) AS found,
           unnest(regexp_extract_all(text, pattern, 1)) AS secret,
           generate_subscripts(regexp_extract_all(text, pattern), 1) AS nth
    FROM documents, rules
),
findings AS (
    SELECT *, sum(length(gap || found)) OVER (PARTITION BY doc_id, kind ORDER BY nth) AS stop,
           stop - length(found) AS start
    FROM cut QUALIFY length(secret) >= shortest
)
SELECT doc_id,
       count(*) FILTER (kind = 'assign') AS n_assign,
       count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), ''))
           AS base_sha256
FROM documents LEFT JOIN findings USING (doc_id) GROUP BY doc_id
