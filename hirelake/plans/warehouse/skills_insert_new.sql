-- Without id, which is free for new skills.
WITH records AS ${distinct_records}, found AS (SELECT DISTINCT unnest(skills) AS name FROM ${cleaned_records})
SELECT name, id AS old_id, category, found.name IS NOT NULL AS in_batch
FROM skills FULL JOIN found USING (name)
