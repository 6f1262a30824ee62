-- One row of 53 rounded measures for each country of all three datasets.
WITH unrounded AS ${dedupe_column_names}
SELECT * FROM ${rounded_mart}
ORDER BY country
