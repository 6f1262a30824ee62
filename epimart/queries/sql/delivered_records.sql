-- Every delivered record with its fields as text, as whole numbers and as doubles, and its fault
-- if it is unsound.
WITH layouts (dataset, kinds) AS (
    -- One letter per field: text, whole number or real number.
    VALUES
        ('vaccinations', 'tttwwwwwrrrwttt'),
        ('cases', 'tttwwwwww'),
        ('indicators', 'ttttwwrwwrrrrrrrrwrwrrrrrwwrrwrrrtwwwwwrrrwrwrrrrrrrrrrrrrr')
),
unquoted AS (
    SELECT
        file_name,
        line_no,
        dataset,
        kinds,
        [
            if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM csv_lines JOIN layouts USING (dataset)
    WHERE line_no > 1 AND line <> ''
),
marked AS (
    SELECT
        *,
        [
            if(f IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN',
                '-nan', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ), NULL, f)
            FOR f IN fields
        ] AS texts,
        [
            if(regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), f, NULL)
            FOR f IN fields
        ] AS numbers
    FROM unquoted
),
typed AS (
    SELECT
        *,
        [TRY_CAST(n AS BIGINT) FOR n IN numbers] AS wholes,
        [if(isfinite(TRY_CAST(n AS DOUBLE)), TRY_CAST(n AS DOUBLE), NULL) FOR n IN numbers] AS reals
    FROM marked
)
SELECT
    *,
    CASE
        WHEN len(fields) <> len(kinds) THEN 'wrong_width'
        WHEN list_bool_or([
            texts[i] IS NOT NULL
            AND (kinds[i] = 'w' AND wholes[i] IS NULL OR kinds[i] = 'r' AND reals[i] IS NULL)
            FOR i IN generate_series(1, len(kinds))
        ]) THEN 'bad_number'
    END AS fault
FROM typed
