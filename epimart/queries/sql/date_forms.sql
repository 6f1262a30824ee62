-- The reports of each dataset by the form of their date.
WITH dates AS (
    SELECT 'vaccinations' AS dataset, date AS text FROM vaccinations
    UNION ALL SELECT 'cases', dateofrecord FROM cases
    UNION ALL SELECT 'indicators', date_noted FROM indicators
),
parsed AS (
    SELECT
        *,
        regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS year_first,
        regexp_full_match(text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AS day_first,
        if(
            (year_first OR day_first) AND text NOT LIKE '%0000%',
            try_strptime(text, ['%Y-%m-%d', '%d/%m/%Y'])::DATE,
            NULL
        ) AS day
    FROM dates
)
SELECT
    dataset,
    CASE
        WHEN coalesce(trim(text, ' '), '') = '' THEN 'blank'
        WHEN NOT (year_first OR day_first) THEN 'unrecognised'
        WHEN day IS NULL THEN 'impossible'
        WHEN year_first THEN 'iso'
        ELSE 'day_first'
    END AS form,
    count(*) AS n_rows,
    min(day) AS first_day,
    max(day) AS last_day
FROM parsed
GROUP BY 1, 2
