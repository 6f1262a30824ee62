-- The kinds of field at each position of the delivered records of the right width.
WITH fields AS (
    SELECT
        dataset,
        generate_subscripts(texts, 1)::INT AS field_no,
        unnest(texts) AS field,
        unnest(numbers) AS number
    FROM ${delivered_records}
    WHERE fault IS DISTINCT FROM 'wrong_width'
),
counts AS (
    SELECT
        dataset,
        field_no,
        count(*) - count(field) AS n_missing,
        count(TRY_CAST(field AS BIGINT)) FILTER (regexp_full_match(field, '[+-]?[0-9]+'))
            AS n_integer,
        count(number) - n_integer AS n_decimal,
        count(field) - count(number) AS n_text
    FROM fields
    GROUP BY dataset, field_no
)
SELECT
    *,
    CASE
        WHEN n_text > 0 THEN 'string'
        WHEN n_decimal > 0 OR n_integer = 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type
FROM counts
