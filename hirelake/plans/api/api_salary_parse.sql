WITH offers AS ${flat_sightings}
SELECT sighting_id, min_salary, max_salary, salary_periodicity, currency FROM ${enriched_offers}
