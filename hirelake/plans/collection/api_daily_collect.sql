SELECT request_id, run_id, ingest_date, if(is_first, 'landed', 'skipped') AS status, if(is_first, pages, 0) AS pages,
    if(is_first, offers, 0) AS offers
FROM ${collection_runs}
