-- The published mart of the stored documents.
WITH vaccinations AS ${stored_vaccinations},
cases AS ${stored_cases},
indicators AS ${stored_indicators}
SELECT * FROM ${published_mart}
