WITH gaps AS (
    SELECT id, fetched_at, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time) AS gap
    FROM ${flat_sightings}
    WHERE id <> ''
    WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (gap >= 336 * 3600e6) OVER (PARTITION BY id ORDER BY fetched_at) AS spell FROM gaps)
GROUP BY id, spell
