WITH offers AS ${first_offers}, items AS (
    SELECT 'contract' AS section, type_contrat_libelle AS item FROM offers
    UNION ALL SELECT 'place', coalesce(lieu, 'Non spécifié') FROM offers
    UNION ALL SELECT 'competence', unnest(competences).libelle FROM offers
)
SELECT section, item, count(*) AS n,
    row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item)::INTEGER AS item_rank,
    (SELECT count(*) FROM offers) AS total_offers
FROM items
WHERE item IS NOT NULL
GROUP BY section, item
QUALIFY item_rank <= 10
