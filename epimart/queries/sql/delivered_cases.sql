-- The sound delivered records of the cases, typed by position.
SELECT
    file_name,
    line_no,
    texts[1] AS dateofrecord,
    texts[2] AS country_code,
    texts[3] AS country_name,
    wholes[4] AS dailydeceased,
    wholes[5] AS totaldeceased,
    wholes[6] AS dailyconfirmed,
    wholes[7] AS dailyrecovered,
    wholes[8] AS totalconfirmed,
    wholes[9] AS totalrecovered
FROM ${delivered_records}
WHERE dataset = 'cases' AND fault IS NULL
