-- The updates received on each day.
WITH updates AS (
    SELECT
        received_at::DATE AS received_on,
        withdrawn,
        coalesce(country_name, '') = '' OR coalesce(dateofrecord, '') = '' AS keyless,
        if(
            regexp_full_match(dateofrecord, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND dateofrecord >= '0001',
            received_on - TRY_CAST(dateofrecord AS DATE),
            NULL
        ) AS delay,
        copies
    FROM (SELECT *, count(*) AS copies FROM case_updates GROUP BY ALL)
)
SELECT
    received_on,
    count(*) AS n_updates,
    (sum(copies) - count(*))::BIGINT AS n_resends,
    count(*) FILTER (withdrawn) AS n_withdrawals,
    count(*) FILTER (keyless) AS n_keyless,
    count(*) FILTER (delay > 7) AS n_late,
    avg(delay) AS mean_delay,
    max(delay)::INT AS max_delay
FROM updates
GROUP BY received_on
