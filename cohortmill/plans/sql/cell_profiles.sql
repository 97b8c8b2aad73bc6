-- uses: value_points
-- Each mailing cell's mean giving features.
SELECT cell_id, feature, count(*) AS n_donors, avg(standard) AS average, avg(raw) AS raw_average
FROM (SELECT donor_id, unnest(features) AS feature, unnest(point) AS standard, unnest(raw) AS raw
    FROM value_points WHERE update_id IS NULL)
    JOIN donor_cells USING (donor_id)
WHERE cell_id IS NOT NULL
GROUP BY ALL
