-- The values that narrow staging types can't hold.
WITH declared AS (
    SELECT
        *,
        TRY_CAST(value AS DOUBLE) AS number,
        CASE
            WHEN dataset = 'vaccinations'
                AND column_name IN ('country', 'iso_code', 'vaccines', 'source_name')
                THEN 'varchar20'
            WHEN column_type = 'VARCHAR' THEN NULL
            WHEN column_name IN ('total_cases', 'new_cases', 'population') THEN NULL
            WHEN dataset = 'indicators' AND column_type = 'DOUBLE' THEN 'float'
            ELSE 'int'
        END AS declared_type
    FROM ${cells}
)
SELECT
    dataset,
    column_name,
    declared_type,
    count(nullif(value, '')) AS n_values,
    count(*) FILTER (
        CASE declared_type
            WHEN 'varchar20' THEN length(value) > 20
            WHEN 'int' THEN number <> floor(number) OR number NOT BETWEEN -2147483648 AND 2147483647
            ELSE abs(number - TRY_CAST(number AS FLOAT)::DOUBLE) > 0.005
        END
    ) AS n_damaged
FROM declared
WHERE declared_type IS NOT NULL
GROUP BY dataset, column_name, declared_type
