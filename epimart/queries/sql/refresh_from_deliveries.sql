-- The published mart of the sound delivered records.
WITH vaccinations AS ${delivered_vaccinations},
cases AS ${delivered_cases},
indicators AS ${delivered_indicators}
SELECT * FROM ${published_mart}
