-- The jobs with their skills after loading the cleaned relation `batch`.
SELECT merged.* EXCLUDE (record_id, action), coalesce(names, []) AS skills
FROM ${merged_jobs} AS merged
LEFT JOIN (SELECT old_job_id, url, list(skill ORDER BY skill) AS names FROM ${merged_links} GROUP BY ALL) AS linked
    ON old_job_id IS NOT DISTINCT FROM old_id AND linked.url IS NOT DISTINCT FROM merged.url
