WITH offers AS ${current_offers}
SELECT keyword, salary_periodicity, currency, count(*) AS offers, avg(min_salary) AS mean_min,
    avg(max_salary) AS mean_max
FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM ${enriched_offers} WHERE min_salary IS NOT NULL)
GROUP BY ALL
