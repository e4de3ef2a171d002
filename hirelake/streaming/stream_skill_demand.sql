WITH records AS ${distinct_records}, mentions AS (
    SELECT url, unnest(skills) AS skill, timezone('UTC', collected_at)::DATE AS day
    FROM ${cleaned_records}
    WHERE url <> ''
)
SELECT window_start, skill, count(DISTINCT url) AS postings
FROM (SELECT *, day - unnest(range(7))::INTEGER AS window_start FROM mentions)
GROUP BY ALL
