-- Per day, the source and stored rows that pair off, compared as the text of all their cells.
WITH sides(dataset, day, is_stored, cells) AS (
    SELECT 'vaccinations', date, false, to_json(t) FROM vaccinations AS t
    UNION ALL SELECT 'cases', dateofrecord, false, to_json(t) FROM cases AS t
    UNION ALL SELECT 'indicators', date_noted, false, to_json(t) FROM indicators AS t
    UNION ALL SELECT 'vaccinations', date, true, to_json(t) FROM ${stored_vaccinations} AS t
    UNION ALL SELECT 'cases', dateofrecord, true, to_json(t) FROM ${stored_cases} AS t
    UNION ALL SELECT 'indicators', date_noted, true, to_json(t) FROM ${stored_indicators} AS t
),
copies AS (
    SELECT
        dataset,
        coalesce(nullif(day, ''), '0') AS report_date,
        count(*) FILTER (NOT is_stored) AS n_source,
        count(*) FILTER (is_stored) AS n_stored
    FROM sides
    GROUP BY 1, 2, regexp_replace(replace(cells, '":NaN', '":null'), '":-0\.0\b', '":0.0', 'g')
)
SELECT
    dataset,
    report_date,
    sum(least(n_source, n_stored))::BIGINT AS n_matched,
    sum(greatest(n_source - n_stored, 0))::BIGINT AS n_only_source,
    sum(greatest(n_stored - n_source, 0))::BIGINT AS n_only_stored
FROM copies
GROUP BY dataset, report_date
