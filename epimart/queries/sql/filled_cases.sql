-- The cases with zero in every missing or empty cell.
SELECT
    coalesce(nullif(dateofrecord, ''), '0') AS dateofrecord,
    coalesce(nullif(country_code, ''), '0') AS country_code,
    coalesce(nullif(country_name, ''), '0') AS country_name,
    coalesce(dailydeceased, 0) AS dailydeceased,
    coalesce(totaldeceased, 0) AS totaldeceased,
    coalesce(dailyconfirmed, 0) AS dailyconfirmed,
    coalesce(dailyrecovered, 0) AS dailyrecovered,
    coalesce(totalconfirmed, 0) AS totalconfirmed,
    coalesce(totalrecovered, 0) AS totalrecovered
FROM cases
