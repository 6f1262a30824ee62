-- The kinds of value in each field of each collection.
WITH fields AS (
    SELECT dataset, unnest(names) AS field_name, json_type(unnest(json_values)) AS kind
    FROM ${document_objects}
),
sizes AS (SELECT dataset, count(*) AS n_documents FROM ${document_objects} GROUP BY dataset)
SELECT
    dataset,
    field_name,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
    count(*) FILTER (kind = 'VARCHAR') AS n_text,
    count(*) FILTER (kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other,
    n_documents - count(*) AS n_absent
FROM fields JOIN sizes USING (dataset)
GROUP BY dataset, field_name, n_documents
