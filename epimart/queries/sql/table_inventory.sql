-- The size of each staging table.
SELECT 'vaccinations' AS table_name, count(*) AS n_rows, 15 AS n_columns FROM vaccinations
UNION ALL SELECT 'cases', count(*), 9 FROM cases
UNION ALL SELECT 'indicators', count(*), 59 FROM indicators
