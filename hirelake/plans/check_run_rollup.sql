WITH counted AS (
    SELECT check_run_id, checked_at, len(statuses)::INTEGER AS total,
        [
            len([status FOR status IN statuses IF status = wanted])::INTEGER
            FOR wanted IN ['success', 'warning', 'failed', 'not_tested']
        ] AS counts
    FROM (SELECT *, coalesce([entry.status FOR entry IN checks], []) AS statuses FROM check_runs)
)
SELECT check_run_id, checked_at, total, counts[1] AS success, counts[2] AS warning, counts[3] AS failed,
    counts[4] AS not_tested, (total - list_sum(counts))::INTEGER AS other,
    (((2000 * counts[1] + total) // nullif(2 * total, 0)) * 0.1)::VARCHAR || '%' AS success_rate
FROM counted
