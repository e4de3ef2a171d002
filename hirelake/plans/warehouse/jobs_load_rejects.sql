WITH records AS ${distinct_records}
SELECT record_id, url, reasons FROM ${cleaned_records} WHERE reasons <> []
