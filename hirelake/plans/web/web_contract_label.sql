WITH records AS ${distinct_records}
SELECT record_id, contract_label FROM ${labelled_contracts}
