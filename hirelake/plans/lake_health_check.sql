WITH records AS ${distinct_records}, cleaned AS ${cleaned_records}, items AS (
    SELECT split_part(path, '/', 2) || '_files_readable' AS name, status IN ('corrupt', 'no_results') AS fault
    FROM ${raw_file_audit} WHERE status <> 'not_json'
    UNION ALL SELECT 'offers_have_ids', coalesce(id, '') = '' FROM ${flat_sightings}
    UNION ALL SELECT 'records_fit_warehouse', reasons <> [] FROM cleaned
    UNION ALL SELECT 'record_dates_readable', scraped_at IS NULL FROM cleaned
    UNION ALL SELECT 'links_have_jobs', job_id NOT IN (SELECT id FROM jobs) FROM job_skills
    UNION ALL SELECT 'links_have_skills', skill_id NOT IN (SELECT id FROM skills) FROM job_skills
    UNION ALL SELECT 'urls_are_unique', count(*) > 1 FROM jobs WHERE url IS NOT NULL GROUP BY url
), checks (name, tolerance) AS (
    VALUES ('api_files_readable', 0.05), ('web_files_readable', 0.05), ('agency_files_readable', 0.05),
        ('offers_have_ids', 0.05), ('records_fit_warehouse', 0.05), ('record_dates_readable', 0.05),
        ('links_have_jobs', 0), ('links_have_skills', 0), ('urls_are_unique', 0)
), counts AS (
    SELECT name, tolerance, count(fault) AS checked, count(*) FILTER (fault) AS problems
    FROM checks LEFT JOIN items USING (name)
    GROUP BY ALL
)
SELECT name,
    CASE
        WHEN checked = 0 THEN 'not_tested'
        WHEN problems = 0 THEN 'success'
        WHEN problems <= tolerance * checked THEN 'warning'
        ELSE 'failed'
    END AS status,
    checked, problems
FROM counts
