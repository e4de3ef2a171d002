WITH records AS ${distinct_records}
SELECT record_id, title, company, location, description FROM ${cleaned_records}
