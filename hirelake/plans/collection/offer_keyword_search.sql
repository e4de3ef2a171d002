WITH offers AS ${current_offers}
SELECT request_id, id, intitule FROM ${keyword_hits} WHERE in_town
