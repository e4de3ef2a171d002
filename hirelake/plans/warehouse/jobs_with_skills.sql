SELECT id, title, company, location, contract_type, source, scraped_at,
    coalesce((SELECT list(skill ORDER BY skill) FROM ${sound_links} WHERE job_id = job.id), []) AS skills
FROM jobs AS job
