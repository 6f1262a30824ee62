-- The aligned summaries without the rows that have a null.
SELECT * FROM ${align_outer} WHERE COLUMNS(*) IS NOT NULL
