-- The measures of the cases per upper-cased name.
SELECT
    upper(country_name) AS country,
    avg(dailydeceased) AS dailydeceased,
    max(totaldeceased) AS totaldeceased,
    avg(dailyconfirmed) AS dailyconfirmed,
    avg(dailyrecovered) AS dailyrecovered,
    max(totalconfirmed) AS totalconfirmed,
    max(totalrecovered) AS totalrecovered
FROM ${filled_cases}
GROUP BY 1
ORDER BY 1
