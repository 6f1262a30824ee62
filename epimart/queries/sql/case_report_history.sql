-- Each original report and each distinct update, valid until the report's next version.
WITH updates AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY upper(country_name), dateofrecord ORDER BY received_at, update_id
        ) AS version_no
    FROM (SELECT DISTINCT * FROM case_updates)
),
versions AS (
    FROM updates UNION ALL BY NAME SELECT *, 0 AS version_no, false AS withdrawn FROM cases
)
SELECT
    upper(v.country_name) AS country,
    v.dateofrecord,
    v.version_no,
    v.update_id,
    v.received_at AS valid_from,
    later.received_at AS valid_to,
    v.withdrawn,
    valid_to IS NULL AND NOT v.withdrawn AS is_current,
    v.dailydeceased, v.totaldeceased, v.dailyconfirmed,
    v.dailyrecovered, v.totalconfirmed, v.totalrecovered
FROM versions AS v
LEFT JOIN updates AS later
    ON upper(later.country_name) = upper(v.country_name)
    AND later.dateofrecord = v.dateofrecord
    AND later.version_no = v.version_no + 1
WHERE v.country_name <> '' AND v.dateofrecord <> ''
