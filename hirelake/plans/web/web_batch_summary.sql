WITH records AS ${file_postings}, cleaned AS ${cleaned_records}, items AS (
    SELECT feed, 'contract' AS section, contract_type AS item FROM cleaned
    UNION ALL SELECT feed, 'source', source FROM cleaned
    UNION ALL SELECT feed, 'skill', unnest(skills) FROM cleaned
    UNION ALL SELECT feed, 'rejected', unnest(reasons) FROM cleaned
    UNION ALL SELECT feed, 'total', 'postings' FROM cleaned
)
SELECT feed, section, item, count(*) AS n
FROM items
GROUP BY feed, section, item
QUALIFY row_number() OVER (PARTITION BY feed, section ORDER BY n DESC, item) <= 10
