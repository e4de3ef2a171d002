-- Without etl_timestamp, which is the time of the run.
WITH offers AS ${api_files_read}
SELECT * FROM ${api_jobs}
