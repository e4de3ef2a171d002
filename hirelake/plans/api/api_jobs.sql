-- The relation `offers` as rows of the warehouse table, without those that exceed its column widths.
SELECT id, intitule, description_clean, entreprise_clean, lieu AS lieu_travail, type_contrat, contract_type_std,
    experience_level, min_salary, max_salary, salary_periodicity, currency,
    timezone('UTC', date_creation::TIMESTAMP) AS date_creation,
    timezone('UTC', date_actualisation::TIMESTAMP) AS date_actualisation,
    keyword_count, COLUMNS('^has_'), 'PUBLIC_API' AS source
FROM ${enriched_offers}
WHERE (len(id) > 100 OR len(type_contrat) > 50 OR greatest(len(intitule), len(entreprise_clean), len(lieu)) > 255)
    IS NOT TRUE
