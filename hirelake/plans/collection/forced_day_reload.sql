SELECT DISTINCT sighting_id, request_id, run_id, ingest_date, id, NOT is_first AS replaced
FROM api_offers JOIN ${collection_runs} USING (request_id, run_id)
WHERE if(ingest_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30', is_last, is_first)
