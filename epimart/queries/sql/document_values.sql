-- Each stored JSON object, as maps from field name to its text, whole number and double.
SELECT
    doc_id,
    dataset,
    map(names, [v ->> '$' FOR v IN json_values]) AS texts,
    map(names, [
        if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(v::VARCHAR AS BIGINT), NULL)
        FOR v IN json_values
    ]) AS wholes,
    map(names, [
        if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(v::VARCHAR AS DOUBLE), NULL)
        FOR v IN json_values
    ]) AS reals
FROM ${document_objects}
