WITH placed AS (SELECT id AS job_id, regexp_extract(location, '[A-Za-zÀ-ÿ-]+') AS place FROM jobs),
demands AS (SELECT DISTINCT job_id, place, skill FROM ${sound_links} JOIN placed USING (job_id)),
top_skills AS (SELECT skill FROM demands GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 20),
top_places AS (
    SELECT place, count(*) AS place_jobs FROM placed WHERE place <> '' GROUP BY place ORDER BY 2 DESC, place LIMIT 15
)
SELECT place, skill, count(job_id) AS jobs, count(job_id) / any_value(place_jobs) AS share
FROM (SELECT *, unnest((SELECT list(skill) FROM top_skills)) AS skill FROM top_places)
LEFT JOIN demands USING (place, skill)
GROUP BY place, skill
