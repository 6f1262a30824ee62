-- The analysts' mart: other measures, and no zero fill.
SELECT *
FROM (
    SELECT
        upper(country) AS country,
        max(if(isnan(people_vaccinated_per_hundred), NULL, people_vaccinated_per_hundred))
            AS max_people_vaccinated_per_hundred,
        avg(daily_vaccinations) AS mean_daily_vaccinations
    FROM vaccinations
    GROUP BY 1
)
JOIN (
    SELECT
        upper(country_name) AS country,
        sum(dailyconfirmed)::BIGINT AS sum_dailyconfirmed,
        sum(dailydeceased)::BIGINT AS sum_dailydeceased,
        max(totalrecovered) AS max_totalrecovered
    FROM cases
    GROUP BY 1
) USING (country)
JOIN (
    SELECT
        upper(location) AS country,
        max(if(isnan(total_cases_per_million), NULL, total_cases_per_million))
            AS max_total_cases_per_million,
        max(if(isnan(total_deaths_per_million), NULL, total_deaths_per_million))
            AS max_total_deaths_per_million,
        avg(if(isnan(reproduction_rate), NULL, reproduction_rate)) AS mean_reproduction_rate,
        avg(if(isnan(positive_rate), NULL, positive_rate)) AS mean_positive_rate,
        max(icu_patients) AS max_icu_patients,
        min(if(isnan(stringency_index), NULL, stringency_index)) AS min_stringency_index,
        max(if(isnan(stringency_index), NULL, stringency_index)) AS max_stringency_index,
        max(if(isnan(median_age), NULL, median_age)) AS max_median_age
    FROM indicators
    GROUP BY 1
) USING (country)
WHERE country <> ''
