WITH records AS ${distinct_records}, postings AS (
    SELECT max(record_id) AS record_id, count(*) AS records,
        list_sort(list(DISTINCT concat(search_query, '|', search_location))) AS searches,
        min(collected_at) AS first_collected, max(collected_at) AS last_collected
    FROM records
    GROUP BY url, if(url <> '', NULL, records.record_id)
)
SELECT record_id, url, title, company, location, contract_type, description, postings.* EXCLUDE (record_id)
FROM postings JOIN records USING (record_id)
