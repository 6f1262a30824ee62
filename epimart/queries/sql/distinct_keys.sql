-- Each dataset's spellings with their join keys.
SELECT dataset, spelling, upper(spelling) AS country, count(*) AS n_rows
FROM (SELECT dataset, coalesce(nullif(name, ''), '0') AS spelling FROM ${report_names})
GROUP BY dataset, spelling
