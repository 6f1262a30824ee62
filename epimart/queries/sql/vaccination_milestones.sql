-- The first day on which each country as a whole had reached each coverage.
WITH reports AS (
    SELECT DISTINCT
        country,
        report_day,
        people_vaccinated_per_hundred AS own,
        coalesce(
            if(people_vaccinated > 0 AND people_vaccinated_per_hundred > 0
                    AND isfinite(people_vaccinated_per_hundred),
                people_vaccinated * 1e2 / people_vaccinated_per_hundred, NULL),
            if(daily_vaccinations > 0 AND daily_vaccinations_per_million > 0
                    AND isfinite(daily_vaccinations_per_million),
                daily_vaccinations * 1e6 / daily_vaccinations_per_million, NULL)
        ) AS people
    FROM ${dated_vaccinations}
    WHERE NOT isnan(own)
),
daily AS (
    SELECT
        country,
        report_day,
        if(min(own) = max(own), min(own), round(sum(own * weight) / sum(weight), 12)) AS coverage
    FROM (
        SELECT *, coalesce(people, avg(people) OVER (PARTITION BY country, report_day), 1) AS weight
        FROM reports
    )
    GROUP BY country, report_day
),
starts AS (
    SELECT country, min(report_day) AS first_day, unnest([1, 10, 25, 50]) AS percent
    FROM ${dated_vaccinations}
    GROUP BY country
)
SELECT
    country,
    first_day,
    percent,
    min(report_day) AS reached_on,
    (reached_on - first_day)::INT AS n_days
FROM daily JOIN starts USING (country)
WHERE coverage >= percent
GROUP BY country, first_day, percent
