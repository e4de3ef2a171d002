WITH newest AS (
    SELECT store, doc FROM ${json_files}
    WHERE starts_with(path, 'processed/') AND ends_with(path, '.json') AND store IN ('local', 'remote')
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY modified_at DESC, path DESC, file_id DESC) = 1
), listed AS (
    SELECT job ->> '$.contract_type' AS contract_type, job ->> '$.source' AS source, job ->> '$.location' AS location,
        timezone('UTC', try_cast(job ->> '$.scraped_at' AS TIMESTAMP)) AS scraped_at, job ->> '$.skills[*]' AS skills
    FROM (SELECT store, unnest(json_extract(doc, '$[*]')) AS job FROM newest)
    WHERE json_type(job) = 'OBJECT'
    QUALIFY store = max(store) OVER ()
)
SELECT * FROM ${report_lines}
