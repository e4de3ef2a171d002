WITH offers AS ${current_offers}, members AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sectors
    FROM (SELECT DISTINCT sector, id, entreprise FROM ${keyword_hits} WHERE sector IS NOT NULL AND keywords <> '')
)
SELECT sector, count(id) AS offers, count(*) FILTER (sectors = 1) AS exclusive_offers,
    count(DISTINCT nullif(lower(trim(entreprise, ' ')), '')) AS employers
FROM (SELECT DISTINCT sector FROM search_requests WHERE sector IS NOT NULL) LEFT JOIN members USING (sector)
GROUP BY sector
