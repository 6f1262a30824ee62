-- Worldwide counts per day and to date.
WITH days AS (
    SELECT
        TRY_CAST(dateofrecord AS DATE) AS report_day,
        count(DISTINCT upper(nullif(country_name, ''))) AS n_countries,
        coalesce(sum(dailyconfirmed), 0)::BIGINT AS confirmed,
        coalesce(sum(dailydeceased), 0)::BIGINT AS deceased,
        coalesce(sum(dailyrecovered), 0)::BIGINT AS recovered
    FROM cases
    WHERE regexp_full_match(dateofrecord, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND TRY_CAST(dateofrecord AS DATE) >= DATE '0001-01-01'
    GROUP BY 1
)
SELECT
    *,
    (sum(confirmed) OVER so_far)::BIGINT AS confirmed_to_date,
    (sum(deceased) OVER so_far)::BIGINT AS deceased_to_date,
    (sum(recovered) OVER so_far)::BIGINT AS recovered_to_date
FROM days
WINDOW so_far AS (ORDER BY report_day)
