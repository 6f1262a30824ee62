-- The exact number of values and of distinct values in every column.
SELECT
    dataset,
    column_name,
    count(nullif(value, '')) AS n_values,
    count(DISTINCT nullif(if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value), ''))
        AS n_distinct
FROM ${cells}
GROUP BY dataset, column_name
