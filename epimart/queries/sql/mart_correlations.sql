-- The correlations of every pair of mart measures.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY measure ORDER BY value)
        + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS mean_rank
    FROM ${mart_values}
    WHERE country <> '0'
),
correlated AS (
    SELECT
        a.measure AS measure_a,
        b.measure AS measure_b,
        corr(a.value, b.value) AS pearson,
        corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked AS a JOIN ranked AS b ON a.country = b.country AND a.measure < b.measure
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
),
measures AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (country))) AS '\0' FROM ${country_mart}) ON COLUMNS(*)
)
SELECT a.name AS measure_a, b.name AS measure_b, pearson, spearman
FROM measures AS a
JOIN measures AS b ON a.name < b.name
LEFT JOIN correlated ON correlated.measure_a = a.name AND correlated.measure_b = b.name
