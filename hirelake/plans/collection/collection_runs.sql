-- Each run with its day, and whether it is its request's first or last run of that day.
SELECT request_id, run_id, ingest_date, pages, offers,
    row_number() OVER (PARTITION BY request_id, ingest_date ORDER BY started_at, run_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY request_id, ingest_date ORDER BY started_at DESC, run_id DESC) = 1 AS is_last
FROM (
    SELECT request_id, run_id, min(fetched_at) AS started_at, timezone('UTC', min(fetched_at))::DATE AS ingest_date,
        count(DISTINCT page_no) AS pages, count(DISTINCT sighting_id) AS offers
    FROM api_offers
    GROUP BY request_id, run_id
)
