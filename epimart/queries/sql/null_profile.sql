-- The missing and empty cells of every column.
SELECT
    dataset,
    column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    count(*) FILTER (value = '') AS n_empty,
    0::BIGINT AS n_missing_after
FROM ${cells}
GROUP BY dataset, column_name
