-- Without id, which is free for new jobs.
WITH records AS ${distinct_records}, batch AS (SELECT * FROM ${cleaned_records} WHERE reasons = [])
SELECT * FROM ${loaded_jobs}
