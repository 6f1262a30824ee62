-- The stored documents that are JSON objects, with the names and values of their fields.
SELECT doc_id, dataset, json_keys(object) AS names, json_extract(object, '$.*') AS json_values
FROM (SELECT doc_id, dataset, if(json_valid(body), body, NULL) AS object FROM stored_docs)
WHERE json_type(object) = 'OBJECT'
