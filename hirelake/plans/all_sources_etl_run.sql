WITH files AS (
    SELECT * FROM ${json_files}
    SEMI JOIN (SELECT file_id FROM ${api_file_selection} WHERE file_date >= '20250623') USING (file_id)
), offers AS (
    SELECT * FROM ${offer_occurrences} QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, pos) = 1
), records AS ${file_postings}, checked AS (
    SELECT feed AS source, reasons <> [] AS rejected FROM ${cleaned_records}
    UNION ALL
    SELECT 'api', (
        len(id) > 100 OR len(type_contrat) > 50 OR greatest(len(intitule), len(entreprise_clean), len(lieu)) > 255
    ) IS TRUE
    FROM ${enriched_offers}
)
SELECT source, if(count(rejected) > 0, 'ok', 'empty') AS status, count(rejected) AS records_read,
    count(*) FILTER (rejected) AS records_rejected, count(*) FILTER (NOT rejected) AS records_loaded
FROM (SELECT unnest(['api', 'web', 'agency']) AS source) LEFT JOIN checked USING (source)
GROUP BY source
