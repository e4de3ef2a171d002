WITH records AS ${current_postings}, items AS (
    SELECT 'company' AS section, nullif(trim(company, ' '), 'Entreprise non disponible') AS item FROM records
    UNION ALL SELECT 'location', nullif(trim(location, ' '), 'Lieu non disponible') FROM records
    UNION ALL SELECT 'skill', unnest(skills) FROM ${cleaned_records}
    UNION ALL SELECT 'contract', contract_label FROM ${labelled_contracts}
)
SELECT section, item, count(*) AS n FROM items WHERE item <> '' GROUP BY section, item
QUALIFY section = 'contract' OR row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item) <= 10
UNION ALL SELECT 'summary', 'total_postings', count(*) FROM records
UNION ALL SELECT 'summary', 'total_companies', count(DISTINCT item) FROM items WHERE section = 'company' AND item <> ''
