WITH records AS ${distinct_records}
SELECT record_id, skills FROM ${cleaned_records}
