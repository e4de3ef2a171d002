WITH records AS ${distinct_records}
SELECT record_id, contract_type, source, scraped_at, scraped_at IS NULL AS date_invalid FROM ${cleaned_records}
