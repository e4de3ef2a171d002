-- Without job_id and skill_id, which are free for new jobs and skills.
WITH records AS ${distinct_records}, batch AS ${cleaned_records}
SELECT * FROM ${merged_links}
