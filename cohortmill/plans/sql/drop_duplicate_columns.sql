-- uses: measure_values, study_columns
-- For each numeric column, the first earlier one with the same values.
WITH contents AS (
    SELECT column_name, place, list(value ORDER BY donor_id) AS content
    FROM measure_values JOIN study_columns USING (column_name)
    WHERE update_id IS NULL
    GROUP BY ALL
    UNION ALL SELECT 'stgov_old', 43, list(stgov_old::DOUBLE ORDER BY donor_id) FROM donors
    UNION ALL SELECT 'numprom_old', 44, list(numprom_old::DOUBLE ORDER BY donor_id) FROM donors
)
SELECT
    column_name,
    nullif(first_value(column_name) OVER (PARTITION BY content ORDER BY place), column_name) AS duplicate_of,
    duplicate_of IS NOT NULL AS dropped
FROM contents
