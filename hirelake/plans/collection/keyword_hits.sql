-- Each row of the relation `offers` with each request whose keywords it holds.
SELECT request.*, id, intitule, entreprise, fetched_at,
    coalesce(location, '') = '' OR lower(location) = lower(trim(regexp_replace(lieu, '(?s)^.*? - ', ''), ' ')) AS in_town,
    (distance > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180) IS TRUE AS has_radius,
    CASE WHEN has_radius AND abs(lieu_travail.latitude) <= 90 AND abs(lieu_travail.longitude) <= 180 THEN
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lieu_travail.latitude - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lieu_travail.latitude))
            * sin(radians(lieu_travail.longitude - longitude) / 2) ** 2
        )))
    END AS distance_km
FROM search_requests AS request
JOIN (SELECT *, lower(intitule) AS title_text, lower(description) AS prose FROM offers)
    ON coalesce(keywords, '') = '' OR contains(title_text, lower(keywords)) OR contains(prose, lower(keywords))
