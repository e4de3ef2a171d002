WITH offers AS ${current_offers}, results AS (
    SELECT request_id, id, row_number() OVER (PARTITION BY request_id ORDER BY id) - 1 AS place,
        count(*) OVER (PARTITION BY request_id) AS total_matches,
        150 * if(concat(keywords, location) = '', 21, 10) AS reach
    FROM ${keyword_hits}
    WHERE if(has_radius, distance_km <= distance, in_town)
)
SELECT request_id, (place // 150 + 1)::INTEGER AS page_no, min(place)::INTEGER AS range_start,
    list(id ORDER BY id) AS ids, total_matches, total_matches > reach AS truncated
FROM results
WHERE place < reach
GROUP BY ALL
