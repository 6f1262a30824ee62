-- The mart of the reports after each has been given its canonical name.
WITH names AS (SELECT country AS spelling, canonical FROM ${canonical_names}),
renamed_vaccinations AS (
    SELECT * REPLACE (canonical AS country)
    FROM vaccinations JOIN names ON spelling = upper(country)
),
renamed_cases AS (
    SELECT * REPLACE (canonical AS country_name)
    FROM cases JOIN names ON spelling = upper(country_name)
),
renamed_indicators AS (
    SELECT * REPLACE (canonical AS location)
    FROM indicators JOIN names ON spelling = upper(location)
)
SELECT *
FROM (
    WITH vaccinations AS (FROM renamed_vaccinations),
    cases AS (FROM renamed_cases),
    indicators AS (FROM renamed_indicators)
    SELECT * FROM ${country_mart}
)
