-- The vaccinations without a null or NaN cell.
SELECT * FROM ${vaccination_documents} WHERE COLUMNS(*) IS NOT NULL
