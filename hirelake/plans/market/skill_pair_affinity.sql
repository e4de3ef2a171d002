WITH demands AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS skill_jobs FROM (SELECT DISTINCT job_id, skill FROM ${sound_links})
), pairs AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs_both, a.skill_jobs AS jobs_a, b.skill_jobs AS jobs_b
    FROM demands AS a JOIN demands AS b ON a.job_id = b.job_id AND a.skill < b.skill
    GROUP BY ALL
)
SELECT *, jobs_both / (jobs_a + jobs_b - jobs_both) AS jaccard,
    jobs_both * (SELECT count(*) FROM jobs) / (jobs_a * jobs_b) AS lift
FROM pairs
