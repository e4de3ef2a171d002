-- The relation `records` with the scraper's contract label.
SELECT *,
    CASE
        WHEN coalesce(contract_type, '') IN ('', 'Type de contrat non disponible') THEN 'Type de contrat non spécifié'
        WHEN regexp_matches(wording, 'cdi|permanent|indéterminé|indetermine|indefinite') THEN 'CDI'
        WHEN regexp_matches(wording, 'cdd|fixed|déterminé|determine|temporary') THEN 'CDD'
        WHEN regexp_matches(wording, 'stage|intern') THEN 'Stage'
        WHEN regexp_matches(wording, 'freelance|indépendant|independant|contractor') THEN 'Freelance'
        WHEN regexp_matches(wording, 'alternance|apprentissage|apprenticeship|alternating') THEN 'Alternance'
        WHEN regexp_matches(wording, 'temps partiel|part time|part-time') THEN 'Temps partiel'
        WHEN regexp_matches(wording, 'vdi|vendeur') THEN 'VDI'
        ELSE upper(wording[1]) || wording[2:]
    END AS contract_label
FROM (SELECT *, lower(contract_type) AS wording FROM records)
