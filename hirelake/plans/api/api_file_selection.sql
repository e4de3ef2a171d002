SELECT file_name, file_date, file_id, store, path
FROM (
    SELECT *, [piece FOR piece IN split(file_name, '_') IF regexp_full_match(piece, '\d{8}')][1] AS file_date
    FROM ${json_files}
)
WHERE starts_with(path, 'raw/api/') AND ends_with(path, '.json') AND file_date BETWEEN '20250101' AND '20250630'
    AND (store = 'remote' OR (store = 'local' AND path = 'raw/api/' || file_name))
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY store, path, file_id) = 1
