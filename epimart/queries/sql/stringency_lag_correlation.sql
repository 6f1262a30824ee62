-- The correlation of stringency with the reproduction rate some weeks later.
WITH daily AS (
    SELECT
        country,
        report_day,
        max(if(isnan(stringency_index), NULL, stringency_index)) AS stringency,
        max(if(isnan(reproduction_rate), NULL, reproduction_rate)) AS rate
    FROM ${dated_indicators}
    GROUP BY ALL
),
earlier AS (SELECT *, unnest([0, 7, 14, 21, 28]) AS lag_days FROM daily)
SELECT
    earlier.country,
    lag_days,
    count(*) AS n_pairs,
    if(
        count(*) >= 3 AND count(DISTINCT earlier.stringency) > 1 AND count(DISTINCT later.rate) > 1,
        corr(earlier.stringency, later.rate),
        NULL
    ) AS correlation
FROM earlier
JOIN daily AS later
    ON later.country = earlier.country AND later.report_day = earlier.report_day + lag_days
WHERE earlier.stringency IS NOT NULL AND later.rate IS NOT NULL
GROUP BY ALL
