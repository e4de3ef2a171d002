WITH pages AS (
    SELECT run_id, page_no, count(*) AS offers, count(DISTINCT id) FILTER (id <> '' AND page_no = first_page) AS new_ids
    FROM (SELECT *, min(page_no) OVER (PARTITION BY run_id, id) AS first_page FROM ${flat_sightings})
    GROUP BY run_id, page_no
)
SELECT run_id, page_no, offers, (sum(offers) OVER in_order)::BIGINT AS running_offers, new_ids,
    page_no::BIGINT - lag(page_no, 1, 0) OVER in_order - 1 AS missing_before,
    (sum(offers) OVER (PARTITION BY run_id))::BIGINT AS run_offers
FROM pages
WINDOW in_order AS (PARTITION BY run_id ORDER BY page_no)
