WITH offers AS ${api_files_read}
SELECT id, description, intitule_clean, description_clean, lieu_clean, entreprise_clean, min_salary, max_salary,
    salary_periodicity, currency, contract_type_std, experience_level, date_creation, date_actualisation,
    extracted_keywords
FROM ${enriched_offers}
