-- The share of hospital beds in use, per country.
WITH reports AS (
    SELECT DISTINCT
        country,
        report_day,
        hosp_patients_per_million / (hospital_beds_per_thousand * 1000) AS own,
        coalesce(
            if(total_cases > 0 AND total_cases_per_million > 0
                    AND isfinite(total_cases_per_million),
                total_cases * 1e6 / total_cases_per_million, NULL),
            if(hosp_patients > 0 AND hosp_patients_per_million > 0
                    AND isfinite(hosp_patients_per_million),
                hosp_patients * 1e6 / hosp_patients_per_million, NULL)
        ) AS people
    FROM ${dated_indicators}
    WHERE hospital_beds_per_thousand > 0
        AND NOT isnan(hospital_beds_per_thousand)
        AND NOT isnan(hosp_patients_per_million)
),
daily AS (
    SELECT
        country,
        report_day,
        if(min(own) = max(own), min(own), round(sum(own * weight) / sum(weight), 12)) AS share
    FROM (
        SELECT *, coalesce(people, avg(people) OVER (PARTITION BY country, report_day), 1) AS weight
        FROM reports
    )
    GROUP BY country, report_day
)
SELECT
    country,
    count(*) AS n_days,
    count(*) FILTER (share > 0.1) AS n_strained_days,
    max(share) AS peak_share,
    first(report_day ORDER BY share DESC, report_day) AS peak_day
FROM daily
GROUP BY country
