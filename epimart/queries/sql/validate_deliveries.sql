-- The sound and unsound records of each delivered file.
SELECT
    file_name,
    dataset,
    count(*) FILTER (line_no > 1 AND line = '') AS n_empty,
    count(fields) AS n_records,
    count(*) FILTER (fault = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (fault = 'bad_number') AS n_bad_number,
    count(fields) - count(fault) AS n_sound,
    min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line
FROM csv_lines LEFT JOIN ${delivered_records} USING (file_name, line_no, dataset)
WHERE dataset IN ('vaccinations', 'cases', 'indicators')
GROUP BY file_name, dataset
