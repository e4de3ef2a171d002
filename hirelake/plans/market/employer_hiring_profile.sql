WITH offers AS (SELECT *, lower(trim(entreprise, ' ')) AS employer FROM ${current_offers} WHERE employer <> ''),
totals AS (
    SELECT employer, count(*) AS offers, count(*) FILTER (contains(lower(type_contrat), 'cdi')) / count(*) AS cdi_share,
        avg(last_day - first_day + 1) AS mean_days
    FROM offers
    GROUP BY employer
), peaks AS (
    SELECT employer, count(*) AS peak_offers, day AS peak_day
    FROM (SELECT employer, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM offers)
    GROUP BY employer, day
    QUALIFY row_number() OVER (PARTITION BY employer ORDER BY count(*) DESC, day) = 1
), titles AS (
    SELECT employer, list(intitule ORDER BY n DESC, intitule)[:3] AS top_titles
    FROM (SELECT employer, intitule, count(*) AS n FROM offers WHERE intitule IS NOT NULL GROUP BY ALL)
    GROUP BY employer
)
SELECT * REPLACE (coalesce(top_titles, []) AS top_titles)
FROM totals JOIN peaks USING (employer) LEFT JOIN titles USING (employer)
