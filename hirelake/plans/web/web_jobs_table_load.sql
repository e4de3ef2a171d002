-- Without remote_policy, and without etl_timestamp, which is the time of the run.
WITH records AS ${current_postings}, offers AS (
    SELECT url, nullif(salary, 'Salaire non disponible') AS salaire, description, '' AS intitule, '' AS lieu,
        '' AS entreprise, '' AS type_contrat, '' AS date_creation, '' AS date_actualisation
    FROM records
), written_dates AS (
    WITH records AS (SELECT * REPLACE (coalesce(publication_date, '') AS scraped_at) FROM ${current_postings})
    SELECT url, scraped_at AS written_at,
        regexp_extract(lower(publication_date), 'il y a (\d{1,3}) (jour|semaine|mois|an)', ['n', 'unit']) AS ago
    FROM ${cleaned_records}
)
SELECT url, sha256(url) AS id, title, company, location, contract_type, cleaned.description AS description_clean,
    min_salary, max_salary, salary_periodicity, currency, experience_level,
    coalesce(
        collected_at - to_hours(
            24 * try_cast(ago.n AS BIGINT) * MAP {'jour': 1, 'semaine': 7, 'mois': 30, 'an': 365}[ago.unit]
        ),
        written_at
    ) AS published_at,
    scraped_at AS scrape_date, keyword_count, COLUMNS('^has_'), 'JOB_BOARD' AS source
FROM ${cleaned_records} AS cleaned
JOIN ${enriched_offers} USING (url)
JOIN written_dates USING (url)
WHERE reasons = []
