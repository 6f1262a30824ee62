-- Each country's rates per day, weighted by the people that each report covers.
WITH reports AS (
    SELECT
        country,
        report_day,
        if(total_cases > 0 AND total_cases_per_million > 0 AND isfinite(total_cases_per_million),
            total_cases * 1e6 / total_cases_per_million, NULL) AS weight,
        nullif(COLUMNS('_per_(million|hundred)$'), 'NaN'::DOUBLE)
    FROM ${dated_indicators}
),
days AS (
    SELECT
        country,
        report_day,
        count(*) AS n_reports,
        coalesce(weighted_avg(COLUMNS('_per_'), weight), avg(COLUMNS('_per_')))
    FROM reports
    GROUP BY country, report_day
)
SELECT
    country, report_day, n_reports,
    new_cases_per_million, total_cases_per_million,
    new_deaths_per_million, total_deaths_per_million,
    hosp_patients_per_million, icu_patients_per_million,
    people_vaccinated_per_hundred, people_fully_vaccinated_per_hundred
FROM days
