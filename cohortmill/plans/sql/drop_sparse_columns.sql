-- uses: missing_value_report, study_columns
-- The study columns that are dense enough, or spared.
SELECT column_name, row_number() OVER (ORDER BY place)::INT AS column_no, n_rows - n_missing AS n_present,
    is_sparse AS spared
FROM missing_value_report JOIN study_columns USING (column_name)
WHERE NOT is_sparse OR column_name IN ('major', 'pepstrfl', 'wealth2')
