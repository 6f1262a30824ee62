-- Every day of each country's campaign, with its totals carried forward.
WITH daily AS (
    SELECT
        country,
        report_day,
        true AS reported,
        max(total_vaccinations) AS doses,
        max(people_vaccinated) AS started,
        max(people_fully_vaccinated) AS finished
    FROM ${dated_vaccinations}
    GROUP BY country, report_day
),
calendar AS (
    SELECT
        country,
        unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE
            AS report_day
    FROM daily
    GROUP BY country
)
SELECT
    country,
    report_day,
    reported IS NOT NULL AS has_report,
    last_value(doses IGNORE NULLS) OVER so_far AS total_vaccinations,
    last_value(started IGNORE NULLS) OVER so_far AS people_vaccinated,
    last_value(finished IGNORE NULLS) OVER so_far AS people_fully_vaccinated
FROM calendar LEFT JOIN daily USING (country, report_day)
WINDOW so_far AS (PARTITION BY country ORDER BY report_day)
