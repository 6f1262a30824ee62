-- The mart figures that differ once the sound delivered records are added.
WITH updated AS (
    UNPIVOT (SELECT country, COLUMNS(* EXCLUDE (country))::DOUBLE AS '\0' FROM ${append_deliveries})
    ON COLUMNS(* EXCLUDE (country))
    INTO NAME measure VALUE new_value
)
SELECT country, measure, value AS old_value, new_value
FROM updated LEFT JOIN ${mart_values} USING (country, measure)
WHERE value IS DISTINCT FROM new_value
