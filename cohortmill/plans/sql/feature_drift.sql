-- uses: measure_values
-- Each month's updates against the master.
WITH summaries AS (
    SELECT
        date_trunc('month', changed_at)::DATE AS month_start, column_name AS feature, count(*) AS n,
        avg(value) AS mean, stddev_pop(value) AS deviation, 100 * avg((value IS NULL)::INT) AS pct_missing
    FROM measure_values
    WHERE (update_id IS NULL OR changed_at IS NOT NULL)
        AND column_name IN ('income', 'minramnt', 'lastgift', 'cardprom', 'numprm12', 'afc4', 'afc5', 'fedgov', 'vc1')
    GROUP BY ALL
)
SELECT
    u.month_start, feature, u.n AS n_updates, (u.mean - m.mean) / nullif(m.deviation, 0) AS mean_shift,
    u.deviation / nullif(m.deviation, 0) AS sd_ratio, u.pct_missing - m.pct_missing AS missing_shift
FROM summaries u LEFT JOIN (FROM summaries WHERE month_start IS NULL) m USING (feature)
WHERE u.month_start IS NOT NULL
