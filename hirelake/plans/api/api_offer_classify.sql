WITH offers AS ${flat_sightings}
SELECT sighting_id, contract_type_std, experience_level FROM ${enriched_offers}
