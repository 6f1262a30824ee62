-- Each country's latest report with a dose count.
SELECT
    country,
    min(report_day) OVER (PARTITION BY country) AS first_day,
    report_day,
    total_vaccinations,
    people_vaccinated,
    people_fully_vaccinated,
    total_vaccinations::DOUBLE * 100 / population AS doses_per_hundred
FROM ${dated_vaccinations} LEFT JOIN ${populations} USING (country)
WHERE total_vaccinations IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country
    ORDER BY
        report_day DESC,
        total_vaccinations DESC,
        people_vaccinated DESC NULLS LAST,
        people_fully_vaccinated DESC NULLS LAST
) = 1
