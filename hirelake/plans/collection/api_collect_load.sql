-- Without etl_timestamp, which is the time of the run.
WITH collected AS (
    WITH offers AS ${current_offers}
    SELECT id FROM ${keyword_hits} WHERE if(has_radius, distance_km <= distance, in_town)
), offers AS (SELECT * FROM ${current_offers} SEMI JOIN collected USING (id))
SELECT * FROM ${api_jobs}
