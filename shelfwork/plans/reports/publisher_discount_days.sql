WITH periods AS (
    SELECT id, editorial_name, start_date, end_date,
           coalesce(start_date - DATE '1970-01-01', -1e12) AS first_day,
           coalesce(end_date - DATE '1970-01-01', 1e12) AS last_day
    FROM discounts JOIN editions USING (isbn)
    WHERE editorial_name IS NOT NULL AND first_day <= last_day
), gaps AS (
    SELECT *, coalesce(first_day > 1 + max(last_day) OVER (
        PARTITION BY editorial_name ORDER BY first_day, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS follows_gap
    FROM periods
), runs AS (
    SELECT *,
           count_if(follows_gap) OVER (PARTITION BY editorial_name ORDER BY first_day, id) AS run
    FROM gaps
)
SELECT *, end_date - start_date + 1 AS days FROM (
    SELECT editorial_name, first(start_date ORDER BY first_day) AS start_date,
           last(end_date ORDER BY last_day) AS end_date, count(*) AS num_discounts
    FROM runs GROUP BY editorial_name, run
)
