SELECT timezone('UTC', fetched_at)::DATE AS day, request_id, count(*) AS sightings,
    count(DISTINCT nullif(id, '')) AS offers, count(*) FILTER (coalesce(id, '') = '') AS missing_ids,
    max(fetched_at) AS last_fetched
FROM ${flat_sightings}
GROUP BY ALL
