SELECT grouping(month, source, contract_type)::INTEGER AS rolled_up, month, source, contract_type,
    count(DISTINCT id) AS jobs, count(DISTINCT nullif(company, '')) AS companies, count(DISTINCT skill_id) AS skills,
    count(skill_id) / count(DISTINCT id) AS skills_per_job
FROM (SELECT *, date_trunc('month', timezone('UTC', scraped_at))::DATE AS month FROM jobs)
LEFT JOIN ${sound_links} ON job_id = id
GROUP BY CUBE (month, source, contract_type)
HAVING count(*) > 0
