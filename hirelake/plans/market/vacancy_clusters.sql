WITH RECURSIVE offers AS ${current_offers}, ties AS (
    SELECT id, tie FROM (
        SELECT id, [origine_offre.url_origine] AS tie FROM offers
        UNION ALL SELECT id, [lower(trim(text, ' ')) FOR text IN [entreprise, intitule, lieu]] FROM offers
    )
    WHERE len([part FOR part IN tie IF part <> '']) = len(tie)
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY tie) AS hub FROM ties
), edges AS (
    SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes
), reached (id, origin) AS (
    SELECT id, id FROM offers
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = id WHERE origin < b
)
SELECT id, min(origin) AS vacancy_id, count(*) OVER (PARTITION BY min(origin)) AS vacancy_size
FROM reached
GROUP BY id
