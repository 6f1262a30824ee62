-- The three summaries side by side, for every country of any of them.
SELECT *
FROM ${agg_vaccinations}
FULL JOIN ${agg_cases} USING (country)
FULL JOIN (
    SELECT * RENAME (
        total_vaccinations_per_hundred AS total_vaccinations_per_hundred_indicators,
        people_vaccinated_per_hundred AS people_vaccinated_per_hundred_indicators,
        people_fully_vaccinated_per_hundred AS people_fully_vaccinated_per_hundred_indicators
    )
    FROM ${agg_indicators}
) USING (country)
