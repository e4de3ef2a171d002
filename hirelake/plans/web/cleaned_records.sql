-- The relation `records` cleaned and standardised, with its skills and the reasons for refusing a record.
-- In lower-case text, the capitals E and S mark where a run of word or of other characters ends and starts.
WITH terms AS (
    SELECT term_id, kind, 'S' || trim(regexp_replace(lower(term), '[\pL\pN_]+', 'ES\0ES', 'g'), 'ES') || 'E' AS term
    FROM skill_terms WHERE term <> ''
), prepared AS (
    SELECT *,
        [
            trim(regexp_replace(regexp_replace(coalesce(text, ''), '<[^>\n]*>', ' ', 'g'), '[^\pL\pN_./,-]+', ' ', 'g'))
            FOR text IN [
                nullif(title, 'Titre non disponible'), nullif(company, 'Entreprise non disponible'),
                nullif(location, 'Lieu non disponible'), nullif(description, 'Description non disponible')
            ]
        ] AS texts,
        regexp_replace(lower(nullif(description, 'Description non disponible')), '[\pL\pN_]+', 'ES\0ES', 'g') AS marked,
        (SELECT string_agg(regexp_escape(term), '|' ORDER BY term_id) FROM terms WHERE kind = 'tech') AS technologies,
        (SELECT list(term) FROM terms WHERE kind = 'language') AS languages,
        regexp_extract(
            regexp_replace(scraped_at, '^(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d?:\d\d?)?$', '\3-\2-\1\4'),
            '^(\d{4}-\d\d?-\d\d?)(?:[T ]((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?)?$',
            ['day', 'time', 'zone']
        ) AS written
    FROM records
), cleaned AS (
    SELECT * REPLACE (
            texts[1] AS title, texts[2] AS company, texts[3] AS location, texts[4] AS description,
            CASE
                WHEN coalesce(contract_type, '') IN ('', 'Type de contrat non disponible') THEN 'NON SPECIFIE'
                WHEN regexp_matches(upper(contract_type), 'CDI') THEN 'CDI'
                WHEN regexp_matches(upper(contract_type), 'CDD') THEN 'CDD'
                WHEN regexp_matches(upper(contract_type), 'STAGE') THEN 'STAGE'
                WHEN regexp_matches(upper(contract_type), 'ALTERNANCE|APPRENTISSAGE') THEN 'ALTERNANCE'
                WHEN regexp_matches(upper(contract_type), 'FREELANCE|INDEPENDANT') THEN 'FREELANCE'
                WHEN regexp_matches(upper(contract_type), 'INTERIM') THEN 'INTERIM'
                ELSE 'AUTRE'
            END AS contract_type,
            CASE
                WHEN source IS NOT NULL THEN source
                WHEN contains(lower(url), 'emploi-public') THEN 'PUBLIC_AGENCY'
                WHEN contains(lower(url), 'jobboard') THEN 'JOB_BOARD'
                ELSE 'AUTRE'
            END AS source,
            if(scraped_at IS NULL, collected_at, try_cast(
                written.day || ' ' || coalesce(nullif(written.time, ''), '0:0:0')
                || coalesce(nullif(written.zone, ''), 'Z') AS TIMESTAMPTZ
            )) AS scraped_at
        ),
        list_sort(list_distinct([
            translate(found, 'ES', '') FOR found IN list_concat(
                regexp_extract_all(marked, technologies), [term FOR term IN languages IF contains(marked, term)], []
            )
        ])) AS skills
    FROM prepared
)
SELECT *, [
    reason FOR reason IN [
        if(len(title) > 255, 'title_too_long', NULL), if(len(company) > 255, 'company_too_long', NULL),
        if(len(location) > 255, 'location_too_long', NULL), if(len(url) > 512, 'url_too_long', NULL),
        if(len(source) > 50, 'source_too_long', NULL)
    ] IF reason IS NOT NULL
] AS reasons
FROM cleaned
