WITH records AS (
    SELECT * REPLACE (coalesce(search_query, '') AS search_query, coalesce(search_location, '') AS search_location)
    FROM web_postings
), grid AS (
    SELECT search_query, unnest((SELECT list(DISTINCT search_location) FROM records)) AS search_location
    FROM (SELECT DISTINCT search_query FROM records)
)
SELECT search_query, search_location, row_number() OVER (ORDER BY search_query, search_location) AS search_no,
    count(DISTINCT record_id) AS records, count(DISTINCT nullif(url, '')) AS postings,
    count(DISTINCT collected_at) AS saves
FROM grid LEFT JOIN records USING (search_query, search_location)
GROUP BY search_query, search_location
