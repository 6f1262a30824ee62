-- The published mart of the stored reports and the sound delivered records together.
WITH all_vaccinations AS (FROM vaccinations UNION ALL BY NAME FROM ${delivered_vaccinations}),
all_cases AS (FROM cases UNION ALL BY NAME FROM ${delivered_cases}),
all_indicators AS (FROM indicators UNION ALL BY NAME FROM ${delivered_indicators})
SELECT *
FROM (
    WITH vaccinations AS (FROM all_vaccinations),
    cases AS (FROM all_cases),
    indicators AS (FROM all_indicators)
    SELECT * FROM ${published_mart}
)
