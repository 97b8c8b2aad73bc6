-- uses: tested_values, sigma_outliers
-- What the five-sigma screen removes from each column.
SELECT
    column_name,
    avg(value) AS mean_before,
    stddev_samp(value) AS sd_before,
    any_value(upper_limit) AS upper_limit,
    count(*) FILTER (is_breach) AS n_breaches,
    count(*) FILTER (breached = column_name) AS n_only,
    avg(value) FILTER (outlier_uni = 0) AS mean_after,
    stddev_samp(value) FILTER (outlier_uni = 0) AS sd_after
FROM tested_values JOIN sigma_outliers USING (donor_id)
GROUP BY column_name
