-- The cases after each key's newest update has replaced or withdrawn its rows.
WITH winners AS (
    SELECT *
    FROM case_updates
    WHERE country_name <> '' AND dateofrecord <> ''
    QUALIFY row_number() OVER (
        PARTITION BY upper(country_name), dateofrecord ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT *, NULL::BIGINT AS update_id
FROM cases
ANTI JOIN winners
    ON upper(cases.country_name) = upper(winners.country_name)
    AND cases.dateofrecord = winners.dateofrecord
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, withdrawn) FROM winners WHERE NOT withdrawn
