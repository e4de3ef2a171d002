WITH cells AS (
    SELECT 'api_offers' AS table_name, fetched_at AS seen_at, field, value, NULL AS placeholder
    FROM (SELECT * REPLACE (lieu AS lieu_travail) FROM ${flat_sightings})
    UNPIVOT INCLUDE NULLS (
        value FOR field IN (id, intitule, description, date_creation, lieu_travail, entreprise, type_contrat, salaire)
    )
    UNION ALL
    SELECT 'web_postings', collected_at, field, value, MAP {
        'title': 'Titre non disponible', 'company': 'Entreprise non disponible', 'location': 'Lieu non disponible',
        'contract_type': 'Type de contrat non disponible', 'description': 'Description non disponible',
        'category': 'Secteur non disponible', 'experience': 'Expérience non spécifiée',
        'salary': 'Salaire non disponible', 'publication_date': 'Date non disponible'
    }[field]
    FROM ${distinct_records}
    UNPIVOT INCLUDE NULLS (
        value FOR field IN (
            url, title, company, location, contract_type, description, category, experience, salary, publication_date
        )
    )
), kinds AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(value, '[\t-\r\x85\pZ]*') THEN 'blank'
            WHEN value = placeholder THEN 'placeholder'
            ELSE 'filled'
        END AS kind
    FROM cells
)
SELECT table_name, date_trunc('month', timezone('UTC', seen_at))::DATE AS month, field,
    count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'placeholder') AS n_placeholder, count(*) FILTER (kind = 'filled') AS n_filled,
    count(DISTINCT value) FILTER (kind = 'filled') AS n_distinct, avg((kind = 'filled')::INTEGER) AS filled_share
FROM kinds
GROUP BY ALL
