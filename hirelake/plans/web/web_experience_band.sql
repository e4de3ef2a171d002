SELECT record_id,
    CASE
        WHEN regexp_matches(lower(experience), 'junior|débutant|< 1 an') THEN 'Junior (< 1 an)'
        WHEN regexp_matches(lower(experience), '1 an|1-2') THEN '1-2 ans'
        WHEN regexp_matches(lower(experience), '2 ans|2-3') THEN '2-3 ans'
        WHEN regexp_matches(lower(experience), '3 ans|3-5') THEN '3-5 ans'
        WHEN regexp_matches(lower(experience), '5 ans|5-10') THEN '5-10 ans'
        WHEN regexp_matches(lower(experience), '10 ans|> 10|senior') THEN 'Senior (> 10 ans)'
        ELSE nullif(experience, 'Expérience non spécifiée')
    END AS experience_band
FROM ${distinct_records}
