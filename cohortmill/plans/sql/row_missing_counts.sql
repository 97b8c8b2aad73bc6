-- uses: missing_cells
-- The number and names of each donor's missing values.
SELECT
    donor_id,
    count(*) FILTER (is_missing)::INT AS n_missing,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '') AS missing_columns
FROM missing_cells
WHERE column_name NOT IN ('veterans', 'pvastate', 'pcowners')
GROUP BY donor_id
