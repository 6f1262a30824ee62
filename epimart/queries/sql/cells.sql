-- Every cell of the three datasets as text, with its column's name and type.
WITH wrapped AS (
    UNPIVOT (
        SELECT 'vaccinations' AS dataset, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0'
        FROM vaccinations
        UNION ALL BY NAME
        SELECT 'cases' AS dataset, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0'
        FROM cases
        UNION ALL BY NAME
        SELECT 'indicators' AS dataset, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] AS '\0'
        FROM indicators
    )
    ON COLUMNS(* EXCLUDE (dataset))
    INTO NAME column_name VALUE cell
)
SELECT
    dataset,
    column_name,
    cell[1] AS column_type,
    if(cell[1] = 'DOUBLE' AND cell[2] IN ('nan', '-nan'), NULL, cell[2]) AS value
FROM wrapped
