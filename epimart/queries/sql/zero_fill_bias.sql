-- Each averaged measure per country, with missing cells as zero and with them skipped.
WITH readings AS (
    SELECT country AS name, measure, value::DOUBLE AS value
    FROM vaccinations UNPIVOT INCLUDE NULLS (value FOR measure IN (
        daily_vaccinations_raw, daily_vaccinations, daily_vaccinations_per_million,
        total_vaccinations_per_hundred, people_fully_vaccinated_per_hundred
    ))
    UNION ALL
    SELECT country_name, measure, value
    FROM cases UNPIVOT INCLUDE NULLS (value FOR measure IN (
        dailydeceased, dailyconfirmed, dailyrecovered
    ))
    UNION ALL
    SELECT location, measure, value
    FROM indicators UNPIVOT INCLUDE NULLS (value FOR measure IN (
        total_tests_per_thousand, new_tests_per_thousand, stringency_index, gdp_per_capita,
        female_smokers, life_expectancy, human_development_index
    ))
)
SELECT
    upper(coalesce(nullif(name, ''), '0')) AS country,
    measure,
    count(*) AS n_rows,
    count(if(isnan(value), NULL, value)) AS n_reported,
    avg(if(NOT isnan(value), value, 0)) AS mean_zero_filled,
    avg(if(isnan(value), NULL, value)) AS mean_reported
FROM readings
GROUP BY ALL
