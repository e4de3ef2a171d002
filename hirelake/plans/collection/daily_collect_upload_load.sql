-- Without etl_timestamp, which is the time of the run.
WITH first_of_day AS (
    SELECT sighting.*, run.ingest_date
    FROM ${flat_sightings} sighting JOIN ${collection_runs} run USING (request_id, run_id)
    WHERE is_first AND id != ''
    QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY file_name, pos, sighting_id) = 1
), accepted AS (
    WITH offers AS (SELECT * REPLACE (if(length(id) > 100, id, sighting_id::VARCHAR) AS id) FROM first_of_day)
    SELECT id::BIGINT AS sighting_id FROM ${api_jobs}
), offers AS (
    SELECT * FROM first_of_day SEMI JOIN accepted USING (sighting_id)
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY id)
)
SELECT * FROM ${api_jobs}
