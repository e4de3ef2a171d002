-- The postings in the raw files of each scraped `feed`, from the first store that has any.
WITH listed AS (
    SELECT *, split_part(path, '/', 2) AS feed,
        CASE
            WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
            WHEN json_type(doc, '$.jobs') = 'ARRAY' THEN json_extract(doc, '$.jobs[*]')
            ELSE [doc]
        END AS postings
    FROM ${json_files}
    WHERE regexp_matches(path, '^raw/(web|agency)/') AND ends_with(path, '.json')
        AND (store = 'remote' OR (store = 'local' AND len(split(path, '/')) = 3))
), entries AS (
    SELECT feed, store, path, modified_at, unnest(postings) AS posting, generate_subscripts(postings, 1) - 1 AS pos,
        doc ->> '$.metadata.query' AS search_query, doc ->> '$.metadata.location' AS search_location
    FROM listed
)
SELECT feed, path, pos::INTEGER AS pos, search_query, search_location, modified_at AS collected_at,
    if(json_exists(posting, '$.url'), posting ->> '$.url', '') AS url,
    nullif(posting ->> '$.title', 'Titre non disponible') AS title,
    nullif(posting ->> '$.company', 'Entreprise non disponible') AS company,
    nullif(posting ->> '$.location', 'Lieu non disponible') AS location,
    nullif(posting ->> '$.contract_type', 'Type de contrat non disponible') AS contract_type,
    nullif(posting ->> '$.description', 'Description non disponible') AS description,
    nullif(posting ->> '$.category', 'Secteur non disponible') AS category,
    nullif(posting ->> '$.experience', 'Expérience non spécifiée') AS experience,
    nullif(posting ->> '$.salary', 'Salaire non disponible') AS salary,
    nullif(posting ->> '$.publication_date', 'Date non disponible') AS publication_date,
    posting ->> '$.source' AS source,
    posting ->> '$.scraped_at' AS scraped_at
FROM entries
WHERE json_type(posting) = 'OBJECT'
QUALIFY store = max(store) OVER (PARTITION BY feed)
