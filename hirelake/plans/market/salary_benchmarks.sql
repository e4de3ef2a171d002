WITH offers AS ${current_offers}
SELECT contract_type_std, experience_level, count(*) AS offers, count(pay) AS paid_offers, avg(pay) AS mean_pay,
    quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM ${enriched_offers}
GROUP BY ALL
