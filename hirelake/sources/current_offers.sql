-- The last sighting of each offer id, with the days of its first and last one.
SELECT *,
    timezone('UTC', min(fetched_at) OVER (PARTITION BY id))::DATE AS first_day,
    timezone('UTC', fetched_at)::DATE AS last_day
FROM ${flat_sightings}
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, sighting_id DESC) = 1
