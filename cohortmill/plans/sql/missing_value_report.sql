-- uses: missing_cells
-- Missing values per study column and in all.
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing / n_rows AS pct_missing,
    100 * n_missing >= 40 * n_rows AS is_sparse,
    (SELECT count(*) FROM missing_cells WHERE is_missing) AS total_missing
FROM missing_cells
GROUP BY column_name
