SELECT file_name, timezone('UTC', collected_at)::DATE AS ingest_date, count(*) AS total_jobs,
    list(coalesce(url, '') ORDER BY record_id) AS urls
FROM ${named_records}
GROUP BY ALL
