-- The jobs after merging the cleaned relation `batch` into them by url.
WITH winners AS (
    SELECT * FROM batch WHERE reasons = []
    QUALIFY url IS NULL OR record_id = max(record_id) OVER (PARTITION BY url)
)
SELECT old_id, record_id, if(old_id IS NULL, 'inserted', 'updated') AS action, title, company, location,
    contract_type, description, url, source, scraped_at
FROM winners LEFT JOIN (SELECT id AS old_id, url FROM jobs) USING (url)
UNION ALL
SELECT id, NULL, 'kept', title, company, location, contract_type, description, url, source, scraped_at
FROM jobs ANTI JOIN winners USING (url)
