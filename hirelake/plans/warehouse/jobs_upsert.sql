-- Without id and created_at, which are free for new jobs.
WITH records AS ${distinct_records}, batch AS ${cleaned_records}
SELECT * FROM ${merged_jobs}
