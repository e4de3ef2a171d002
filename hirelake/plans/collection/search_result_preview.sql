WITH offers AS ${current_offers}, results AS (
    SELECT request_id, id, row_number() OVER (PARTITION BY request_id ORDER BY id)::INTEGER AS result_no,
        count(*) OVER (PARTITION BY request_id) AS total_matches
    FROM ${keyword_hits}
    WHERE if(has_radius, distance_km <= distance, in_town)
)
SELECT results.request_id, result_no, total_matches, id, intitule,
    coalesce(entreprise, 'Non spécifié') AS entreprise,
    coalesce(lieu, 'Non spécifié') AS lieu, type_contrat, date_creation, origine_offre.url_origine
FROM results JOIN offers USING (id)
WHERE result_no <= 5
