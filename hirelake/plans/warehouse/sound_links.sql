-- The links whose job and skill exist.
SELECT job_id, skill_id, skills.name AS skill
FROM job_skills JOIN skills ON skills.id = skill_id
WHERE job_id IN (SELECT id FROM jobs)
