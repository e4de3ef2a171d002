WITH counted AS (
    SELECT *, ends_with(path, '.json') AS is_json, coalesce(json_type(doc) IN ('OBJECT', 'ARRAY'), false) AS is_whole,
        CASE
            WHEN NOT (is_json AND is_whole) THEN NULL
            WHEN starts_with(path, 'raw/api/')
                THEN if(json_type(doc, '$.resultats') = 'ARRAY', json_array_length(doc, '$.resultats'), NULL)
            WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)
            WHEN json_type(doc, '$.jobs') = 'ARRAY' THEN json_array_length(doc, '$.jobs')
            ELSE 1
        END::INTEGER AS records
    FROM ${json_files}
    WHERE regexp_matches(path, '^raw/(api|web|agency)/')
)
SELECT file_id, store, path, strlen(content) AS size_bytes,
    CASE
        WHEN NOT is_json THEN 'not_json'
        WHEN NOT is_whole THEN 'corrupt'
        WHEN records IS NULL THEN 'no_results'
        WHEN records = 0 THEN 'empty'
        WHEN try_cast(json_extract(doc, '$.metadata.total_jobs')::VARCHAR AS DOUBLE) <> records THEN 'count_mismatch'
        ELSE 'ok'
    END AS status,
    records
FROM counted
