-- The ten highest countries on each mart measure.
SELECT
    measure,
    (row_number() OVER (PARTITION BY measure ORDER BY value DESC, country))::INT AS place,
    country,
    value AS measure_value
FROM ${mart_values}
WHERE country <> '0'
QUALIFY place <= 10
