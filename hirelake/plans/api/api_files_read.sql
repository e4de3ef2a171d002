WITH files AS (SELECT * FROM ${json_files} SEMI JOIN ${api_file_selection} USING (file_id))
SELECT * EXCLUDE (store, path) FROM ${offer_occurrences}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, pos) = 1
