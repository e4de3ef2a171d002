WITH calendar AS (
    SELECT DISTINCT replace(lower(coalesce(nullif(keywords, ''), 'all')), ' ', '_') AS search_key,
        unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM search_requests
)
SELECT search_key, day, count(*) FILTER (store = 'local') AS local_files,
    count(*) FILTER (store = 'remote') AS remote_files, min(store) FILTER (store IN ('local', 'remote')) AS found_in
FROM (SELECT *, 'offers_' || search_key || strftime(day, '_%Y%m%d') AS beginning FROM calendar)
LEFT JOIN (SELECT store, lower(file_name) AS name FROM ${json_files} WHERE starts_with(path, 'raw/api/'))
    ON starts_with(name, beginning)
GROUP BY search_key, day
