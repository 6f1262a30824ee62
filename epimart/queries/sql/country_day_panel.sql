-- Key variables of all three datasets per country and day.
SELECT
    country,
    report_day,
    coalesce(n_vaccinations, 0) AS n_vaccinations,
    coalesce(n_cases, 0) AS n_cases,
    coalesce(n_indicators, 0) AS n_indicators,
    * EXCLUDE (country, report_day, n_vaccinations, n_cases, n_indicators)
FROM (
    SELECT
        country,
        report_day,
        count(*) AS n_vaccinations,
        sum(daily_vaccinations)::BIGINT AS daily_vaccinations,
        max(if(isnan(people_vaccinated_per_hundred), NULL, people_vaccinated_per_hundred))
            AS people_vaccinated_per_hundred
    FROM ${dated_vaccinations}
    GROUP BY ALL
)
FULL JOIN (
    SELECT
        country,
        report_day,
        count(*) AS n_cases,
        sum(dailyconfirmed)::BIGINT AS dailyconfirmed,
        sum(dailydeceased)::BIGINT AS dailydeceased
    FROM ${dated_cases}
    GROUP BY ALL
) USING (country, report_day)
FULL JOIN (
    SELECT
        country,
        report_day,
        count(*) AS n_indicators,
        sum(new_tests)::BIGINT AS new_tests,
        sum(icu_patients)::BIGINT AS icu_patients,
        avg(if(isnan(stringency_index), NULL, stringency_index)) AS stringency_index,
        avg(if(isnan(reproduction_rate), NULL, reproduction_rate)) AS reproduction_rate
    FROM ${dated_indicators}
    GROUP BY ALL
) USING (country, report_day)
