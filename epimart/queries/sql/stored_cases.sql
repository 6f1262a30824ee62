-- The stored documents of the cases, typed by field name.
SELECT
    texts['dateofrecord'] AS dateofrecord,
    texts['country_code'] AS country_code,
    texts['country_name'] AS country_name,
    wholes['dailydeceased'] AS dailydeceased,
    wholes['totaldeceased'] AS totaldeceased,
    wholes['dailyconfirmed'] AS dailyconfirmed,
    wholes['dailyrecovered'] AS dailyrecovered,
    wholes['totalconfirmed'] AS totalconfirmed,
    wholes['totalrecovered'] AS totalrecovered
FROM ${document_values}
WHERE dataset = 'cases'
