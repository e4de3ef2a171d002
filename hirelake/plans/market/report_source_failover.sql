WITH reports AS (
    SELECT 1 AS turn, 'warehouse' AS served_by, * FROM (
        WITH listed AS (SELECT * REPLACE (list_distinct(skills) AS skills) FROM ${jobs_with_skills})
        SELECT * FROM ${report_lines}
    )
    UNION ALL SELECT 2, 'remote', * FROM (
        WITH lake_files AS (SELECT * FROM main.lake_files WHERE store = 'remote') SELECT * FROM ${snapshot_market_report}
    )
    UNION ALL SELECT 3, 'local', * FROM (
        WITH lake_files AS (SELECT * FROM main.lake_files WHERE store = 'local') SELECT * FROM ${snapshot_market_report}
    )
)
SELECT outage, reports.* EXCLUDE (turn)
FROM (VALUES ('none', 1), ('warehouse', 2), ('warehouse_and_remote', 3)) AS outages(outage, first_turn)
JOIN reports ON turn >= first_turn
QUALIFY turn = min(turn) OVER (PARTITION BY outage)
