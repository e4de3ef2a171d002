-- Each scraped record once, with the name of its envelope.
SELECT *,
    replace(concat_ws(
        '_', 'web', coalesce(nullif(search_query, ''), 'all_jobs'),
        coalesce(nullif(search_location, ''), 'all_locations'),
        strftime(timezone('UTC', collected_at), '%Y%m%d_%H%M%S.json')
    ), ' ', '_') AS file_name
FROM ${distinct_records}
