-- The runs of unreported days between two reported ones.
WITH days AS (
    SELECT 'vaccinations' AS dataset, country, report_day FROM ${dated_vaccinations}
    UNION SELECT 'cases', country, report_day FROM ${dated_cases}
    UNION SELECT 'indicators', country, report_day FROM ${dated_indicators}
)
SELECT
    dataset,
    country,
    report_day + 1 AS gap_start,
    lead(report_day) OVER (PARTITION BY dataset, country ORDER BY report_day) - 1 AS gap_end,
    (gap_end - report_day)::INT AS n_days
FROM days
QUALIFY n_days > 0
