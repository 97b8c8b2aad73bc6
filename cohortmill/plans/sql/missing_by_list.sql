-- uses: missing_cells, missing_value_report
-- Missing values per mailing list in the imputed columns.
SELECT
    list_id,
    column_name,
    count(*) AS n_donors,
    count(*) FILTER (is_missing) AS n_missing,
    100 * count(*) FILTER (is_missing) / count(*) AS pct_missing,
    any_value(overall.pct_missing) AS pct_overall,
    100 * count(*) FILTER (is_missing) >= 40 * count(*) AS is_sparse
FROM missing_cells JOIN missing_value_report overall USING (column_name)
WHERE column_name IN ('income', 'timelag', 'dob', 'wealth2', 'homeownr', 'gender', 'domain_code')
GROUP BY list_id, column_name
