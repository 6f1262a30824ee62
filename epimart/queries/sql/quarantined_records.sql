-- The unsound delivered records.
SELECT file_name, line_no, dataset, fault AS reason, line
FROM csv_lines JOIN ${delivered_records} USING (file_name, line_no, dataset)
WHERE fault IS NOT NULL
