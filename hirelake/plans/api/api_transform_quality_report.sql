WITH offers AS ${first_offers}, enriched AS ${enriched_offers}, lines AS (
    SELECT 'total' AS section, 'offers' AS item, count(*) AS n, NULL::DOUBLE AS mean FROM enriched
    UNION ALL SELECT 'contract', contract_type_std, count(*), NULL FROM enriched GROUP BY 2
    UNION ALL SELECT 'experience', experience_level, count(*), NULL FROM enriched GROUP BY 2
    UNION ALL SELECT 'salary', 'min_salary', count(min_salary), avg(min_salary) FROM enriched
    UNION ALL SELECT 'salary', 'max_salary', count(max_salary), avg(max_salary) FROM enriched
    UNION ALL SELECT 'technology', name[5:], sum(value)::BIGINT, NULL
    FROM (UNPIVOT (SELECT COLUMNS('^has_') FROM enriched) ON COLUMNS(*)) GROUP BY 2
)
SELECT section, item, n, ((2000 * n + total) // (2 * total)) / 10 AS pct, mean
FROM (SELECT *, (SELECT count(*) FROM offers) AS total FROM lines)
WHERE total > 0
