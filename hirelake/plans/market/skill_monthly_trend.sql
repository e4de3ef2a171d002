WITH dated AS (
    SELECT id, date_trunc('month', timezone('UTC', scraped_at))::DATE AS month FROM jobs WHERE scraped_at IS NOT NULL
), shares AS (
    SELECT month, skill, count(DISTINCT id) AS jobs, count(DISTINCT id) / any_value(month_jobs) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY month) AS month_jobs FROM dated) JOIN ${sound_links} ON job_id = id
    GROUP BY month, skill
)
SELECT this.*,
    if(this.month - INTERVAL 1 MONTH IN (SELECT month FROM dated), coalesce(earlier.share, 0), NULL) AS previous_share,
    row_number() OVER (PARTITION BY this.month ORDER BY this.jobs DESC, this.skill)::INTEGER AS month_rank
FROM shares AS this
LEFT JOIN shares AS earlier ON earlier.skill = this.skill AND earlier.month = this.month - INTERVAL 1 MONTH
