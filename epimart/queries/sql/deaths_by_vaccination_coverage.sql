-- Deaths per case by the band of coverage reached at least 14 days earlier.
WITH coverage AS (
    SELECT country, report_day + 14 AS report_day, max(people_vaccinated_per_hundred) AS share
    FROM ${dated_vaccinations}
    WHERE NOT isnan(people_vaccinated_per_hundred)
    GROUP BY 1, 2
)
SELECT
    coalesce(floor(share / 5) * 5, -1)::BIGINT AS band_from,
    count(*) AS n_reports,
    count(DISTINCT country) AS n_countries,
    coalesce(sum(dailyconfirmed), 0)::BIGINT AS confirmed,
    coalesce(sum(dailydeceased), 0)::BIGINT AS deceased,
    if(confirmed > 0, deceased / confirmed, NULL) AS deaths_per_case
FROM ${dated_cases} ASOF LEFT JOIN coverage USING (country, report_day)
GROUP BY 1
