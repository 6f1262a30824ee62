-- The newest update of each report.
SELECT
    upper(country_name) AS country,
    dateofrecord,
    count(DISTINCT update_id) OVER report AS n_updates,
    update_id, received_at, withdrawn,
    dailydeceased, totaldeceased, dailyconfirmed, dailyrecovered, totalconfirmed, totalrecovered
FROM case_updates
WHERE country_name <> '' AND dateofrecord <> ''
WINDOW report AS (PARTITION BY upper(country_name), dateofrecord)
QUALIFY row_number() OVER (report ORDER BY received_at DESC, update_id DESC) = 1
