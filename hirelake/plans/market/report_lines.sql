-- The market report over the relation `listed`: jobs with their list of skills.
WITH counts AS (
    SELECT section, item, count(*) AS n, row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item) AS place
    FROM (
        SELECT 'contract' AS section, contract_type AS item FROM listed
        UNION ALL SELECT 'source', source FROM listed
        UNION ALL SELECT 'location', nullif(regexp_extract(location, '[A-Za-zÀ-ÿ-]+'), '') FROM listed
        UNION ALL SELECT 'skill', unnest(skills) FROM listed
    )
    WHERE item IS NOT NULL
    GROUP BY section, item
), lines AS (
    SELECT section, item, n, NULL::TIMESTAMPTZ AS moment FROM counts
    WHERE place <= CASE section WHEN 'location' THEN 15 WHEN 'skill' THEN 20 ELSE place END
    UNION ALL SELECT 'summary', 'total_jobs', count(*), NULL FROM listed
    UNION ALL SELECT 'summary', 'unique_locations', count(*), NULL FROM counts WHERE section = 'location'
    UNION ALL SELECT 'summary', 'unique_skills', count(*), NULL FROM counts WHERE section = 'skill'
    UNION ALL SELECT 'summary', 'total_mentions', coalesce(sum(n), 0)::BIGINT, NULL FROM counts WHERE section = 'skill'
    UNION ALL SELECT 'summary', 'first_scraped', NULL, min(scraped_at) FROM listed
    UNION ALL SELECT 'summary', 'last_scraped', NULL, max(scraped_at) FROM listed
)
SELECT section, item, n,
    if(section IN ('skill', 'summary'), NULL, ((20000 * n + total) // (2 * total)) / 100) AS pct, moment
FROM (SELECT *, (SELECT count(*) FROM listed) AS total FROM lines)
WHERE total > 0
