SELECT 'missing_job' AS problem, job_id, skill_id FROM job_skills WHERE job_id NOT IN (SELECT id FROM jobs)
UNION ALL
SELECT 'missing_skill', job_id, skill_id FROM job_skills WHERE skill_id NOT IN (SELECT id FROM skills)
UNION ALL
SELECT 'repeated_url', id, NULL FROM jobs WHERE url IS NOT NULL QUALIFY id > min(id) OVER (PARTITION BY url)
