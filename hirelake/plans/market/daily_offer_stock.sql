WITH offers AS ${current_offers}
SELECT day, contract_type_std, count(*) AS listed, count(*) FILTER (day = first_day) AS appeared,
    count(*) FILTER (day = last_day) AS last_seen
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM ${enriched_offers})
GROUP BY ALL
