-- Each mart measure across all countries.
SELECT
    measure,
    count(*) AS n_countries,
    count(*) FILTER (value = 0) AS n_zero,
    min(value) AS min_value,
    median(value) AS median_value,
    avg(value) AS mean_value,
    max(value) AS max_value
FROM ${mart_values}
GROUP BY measure
