-- Without id, which is free, and etl_timestamp, which is the time of the run.
WITH records AS (
    SELECT * REPLACE ('JOB_BOARD' AS source), url AS job_key FROM ${current_postings}
    UNION ALL BY NAME
    SELECT 'PUBLIC_API' AS source, id AS job_key, description FROM ${first_offers}
)
SELECT source, job_key, unnest(skills) AS skill FROM ${cleaned_records}
