-- The first sighting of each offer id, by file name and position.
SELECT * FROM ${flat_sightings}
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, pos, sighting_id) = 1
