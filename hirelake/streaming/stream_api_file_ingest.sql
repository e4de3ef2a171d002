WITH files AS (SELECT * FROM ${json_files} WHERE starts_with(path, 'raw/api/') AND ends_with(path, '.json'))
SELECT id, file_name, store, pos, intitule, entreprise, type_contrat
FROM ${offer_occurrences}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, store, path, pos) = 1
