WITH offers AS ${flat_sightings}
SELECT sighting_id, id, intitule_clean, description_clean, lieu_clean, entreprise_clean, date_creation,
    date_actualisation
FROM ${enriched_offers}
