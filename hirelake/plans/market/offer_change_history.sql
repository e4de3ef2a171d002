WITH compared AS (
    SELECT *, [intitule, description, type_contrat, salaire] AS state, lag(state) OVER in_time AS earlier
    FROM ${flat_sightings}
    WHERE id <> ''
    WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at, sighting_id)
), numbered AS (
    SELECT *, state IS DISTINCT FROM earlier AS is_start,
        (count(*) FILTER (state IS DISTINCT FROM earlier) OVER in_time)::INTEGER AS version_no
    FROM compared
    WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at, sighting_id)
)
SELECT id, version_no, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    sightings,
    list_filter(
        ['intitule', 'description', 'type_contrat', 'salaire'],
        lambda name, i: version_no > 1 AND state[i] IS DISTINCT FROM earlier[i]
    ) AS changed,
    intitule, type_contrat, salaire
FROM (SELECT *, count(*) OVER (PARTITION BY id, version_no) AS sightings FROM numbered)
WHERE is_start
