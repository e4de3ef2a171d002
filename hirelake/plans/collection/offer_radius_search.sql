WITH offers AS ${current_offers}
SELECT request_id, id, distance_km FROM ${keyword_hits} WHERE distance_km <= distance
