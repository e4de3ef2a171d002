WITH folded AS (
    SELECT *, [trim(regexp_replace(strip_accents(lower(text)), '[^a-z0-9]+', ' ', 'g')) FOR text IN texts] AS names
    FROM (
        SELECT id, fetched_at AS seen_at, [entreprise, intitule, regexp_replace(lieu, '(?s)^.*? - ', '')] AS texts
        FROM ${current_offers}
        UNION ALL BY NAME
        SELECT url, collected_at AS seen_at, [
            nullif(company, 'Entreprise non disponible'), nullif(title, 'Titre non disponible'),
            nullif(location, 'Lieu non disponible')
        ] AS texts
        FROM ${current_postings}
    )
    WHERE names[1] <> '' AND names[2] <> '' AND names[3] <> ''
), pairs AS (
    SELECT posting.url, offer.id, abs(epoch_us(posting.seen_at) - epoch_us(offer.seen_at)) // 1000000 AS gap_seconds
    FROM folded AS posting JOIN folded AS offer USING (names)
    WHERE posting.url IS NOT NULL AND offer.id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY url) AS candidates
FROM pairs
WHERE gap_seconds <= 60 * 86400
QUALIFY row_number() OVER (PARTITION BY url ORDER BY gap_seconds, id) = 1
