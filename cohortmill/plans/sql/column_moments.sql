-- uses: measure_values
-- Count, mean, deviations and range of each measure.
SELECT
    column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS sd_sample,
    stddev_pop(value) AS sd_population, min(value) AS min_value, max(value) AS max_value
FROM measure_values
WHERE update_id IS NULL
GROUP BY column_name
