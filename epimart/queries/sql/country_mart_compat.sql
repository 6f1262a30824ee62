-- The mart over narrow staging types, with indicator names as written.
WITH narrow_vaccinations AS (
    SELECT
        country[:20] AS country,
        iso_code, date, vaccines, source_name, source_website,
        least(greatest(
            round(COLUMNS('^(total|people|daily)_.*')),
            -2147483648
        ), 2147483647) AS '\0'
    FROM ${filled_vaccinations}
),
narrow_cases AS (
    SELECT
        dateofrecord, country_code, country_name,
        least(greatest(COLUMNS('^(daily|total).*'), -2147483648), 2147483647) AS '\0'
    FROM ${filled_cases}
),
keyed_indicators AS (
    SELECT
        location AS country,
        population,
        least(greatest(
            COLUMNS(['new_deaths', 'icu_patients', 'new_vaccinations_smoothed_per_million']),
            -2147483648
        ), 2147483647) AS '\0',
        COLUMNS(* EXCLUDE (
            iso_code, continent, location, date_noted, tests_units, population,
            new_deaths, icu_patients, new_vaccinations_smoothed_per_million
        ))::FLOAT::DOUBLE AS '\0'
    FROM ${filled_indicators}
),
unrounded AS (
    WITH vaccinations AS (FROM narrow_vaccinations), cases AS (FROM narrow_cases)
    SELECT *
    FROM ${agg_vaccinations}
    JOIN ${agg_cases} USING (country)
    JOIN (
        SELECT COLUMNS(lambda name: name NOT LIKE '%per_hundred') FROM ${indicator_measures}
    ) USING (country)
)
SELECT * FROM ${rounded_mart}
