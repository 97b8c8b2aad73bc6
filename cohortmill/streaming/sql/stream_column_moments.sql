-- uses: measure_values, merge_donor_updates
-- The moments of each measure over every donor's current record.
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS sd_sample,
    stddev_pop(value) AS sd_population
FROM measure_values v JOIN merge_donor_updates c ON v.donor_id = c.donor_id AND v.update_id IS NOT DISTINCT
    FROM c.update_id
GROUP BY column_name
