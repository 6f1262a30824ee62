-- The published mart once the feed has been merged into the filled cases.
WITH staged AS ${filled_cases},
corrected AS (
    WITH cases AS (FROM staged)
    SELECT * EXCLUDE (update_id) FROM ${upsert_case_updates}
)
SELECT * FROM (WITH cases AS (FROM corrected) SELECT * FROM ${published_mart})
