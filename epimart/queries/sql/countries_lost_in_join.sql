-- The countries that one or two of the datasets lack.
SELECT
    upper(coalesce(nullif(name, ''), '0')) AS country,
    count(*) FILTER (dataset = 'vaccinations') AS n_vaccinations,
    count(*) FILTER (dataset = 'cases') AS n_cases,
    count(*) FILTER (dataset = 'indicators') AS n_indicators,
    concat_ws(
        ',',
        if(n_vaccinations = 0, 'vaccinations', NULL),
        if(n_cases = 0, 'cases', NULL),
        if(n_indicators = 0, 'indicators', NULL)
    ) AS absent_from
FROM ${report_names}
GROUP BY 1
HAVING count(DISTINCT dataset) < 3
