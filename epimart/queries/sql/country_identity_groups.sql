-- The names that chains of shared codes link, found by following every chain.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT upper(trim(name, ' ')) AS country, nullif(upper(trim(code, ' ')), '') AS code
    FROM ${report_names}
    WHERE trim(name, ' ') <> ''
),
reachable (country, other) AS (
    SELECT country, country FROM pairs
    UNION
    SELECT reachable.country, far.country
    FROM reachable
    JOIN pairs AS near ON near.country = reachable.other
    JOIN pairs AS far ON far.code = near.code
)
SELECT country, min(other) AS group_name, count(*) AS n_names
FROM reachable
GROUP BY country
