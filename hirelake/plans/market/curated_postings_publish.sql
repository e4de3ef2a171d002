WITH matches AS ${cross_source_matches}, records AS (
    SELECT * REPLACE ('JOB_BOARD' AS source), url AS job_key, 0::BIGINT AS web_copies
    FROM ${current_postings} ANTI JOIN matches USING (url)
    UNION ALL BY NAME
    SELECT 'PUBLIC_API' AS source, id AS job_key, intitule AS title, entreprise AS company, lieu AS location,
        type_contrat AS contract_type, description, fetched_at AS collected_at,
        (SELECT count(*) FROM matches WHERE matches.id = offer.id) AS web_copies
    FROM ${current_offers} AS offer
)
SELECT source, job_key, title, company, location, contract_type, skills, timezone('UTC', collected_at)::DATE AS seen_on,
    web_copies
FROM ${cleaned_records}
