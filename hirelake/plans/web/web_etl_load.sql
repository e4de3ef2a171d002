-- Without id, which is free for new jobs.
WITH records AS (SELECT *, row_number() OVER (ORDER BY path, pos) AS record_id FROM ${web_files_read}),
batch AS ${cleaned_records}
SELECT * FROM ${loaded_jobs}
