WITH offers AS ${flat_sightings}
SELECT sighting_id, extracted_keywords, keyword_count, COLUMNS('^has_') FROM ${enriched_offers}
