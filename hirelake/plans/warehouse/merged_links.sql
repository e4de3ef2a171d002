-- The links after loading the cleaned relation `batch`, each job named by its former id and its url.
WITH merged AS ${merged_jobs}, links AS (
    SELECT old_id, url, skill, false AS is_new FROM ${sound_links} JOIN merged ON old_id = job_id
    UNION ALL
    SELECT old_id, url, skill, true
    FROM (SELECT url, unnest(skills) AS skill FROM batch WHERE url <> '') JOIN merged USING (url)
)
SELECT old_id AS old_job_id, url, skill, bool_and(is_new) AS is_new FROM links GROUP BY ALL
