-- The sound delivered case records, filled, with the lines that they came from.
SELECT
    file_name,
    line_no,
    coalesce(COLUMNS(['dateofrecord', 'country_code', 'country_name']), '0') AS '\0',
    coalesce(COLUMNS('^(daily|total).*'), 0) AS '\0'
FROM ${delivered_cases}
