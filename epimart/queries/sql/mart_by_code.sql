-- Headline measures per country code, labelled with the code's most frequent indicator name.
WITH doses AS (
    SELECT
        upper(trim(iso_code, ' ')) AS code,
        max(coalesce(total_vaccinations, 0)) AS total_vaccinations,
        avg(coalesce(daily_vaccinations, 0)) AS daily_vaccinations
    FROM vaccinations
    GROUP BY 1
),
outcomes AS (
    SELECT
        upper(trim(country_code, ' ')) AS code,
        max(coalesce(totalconfirmed, 0)) AS totalconfirmed,
        max(coalesce(totaldeceased, 0)) AS totaldeceased,
        avg(coalesce(dailyconfirmed, 0)) AS dailyconfirmed
    FROM cases
    GROUP BY 1
),
health AS (
    SELECT
        upper(trim(iso_code, ' ')) AS code,
        sum(coalesce(new_deaths, 0))::BIGINT AS new_deaths,
        avg(if(NOT isnan(stringency_index), stringency_index, 0)) AS stringency_index,
        max(coalesce(population, 0)) AS population
    FROM indicators
    GROUP BY 1
),
labels AS (
    SELECT code, first(country ORDER BY n_rows DESC, country) FILTER (country <> '') AS country
    FROM (
        SELECT upper(trim(iso_code, ' ')) AS code, upper(location) AS country, count(*) AS n_rows
        FROM indicators
        GROUP BY 1, 2
    )
    GROUP BY code
)
SELECT *
FROM labels JOIN doses USING (code) JOIN outcomes USING (code) JOIN health USING (code)
WHERE code <> ''
