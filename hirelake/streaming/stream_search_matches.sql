WITH offers AS ${flat_sightings}
SELECT request_id, id, min(fetched_at) AS first_matched, max(fetched_at) AS last_matched
FROM ${keyword_hits}
WHERE keywords <> '' AND id <> '' AND in_town
GROUP BY ALL
