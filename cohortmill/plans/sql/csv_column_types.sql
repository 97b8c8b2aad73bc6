-- uses: export_fields, study_columns
-- The type and role that the values of each exported column imply.
SELECT
    column_name,
    count(*) FILTER (regexp_full_match(field, '-?\d+')) AS n_whole,
    count(*) FILTER (regexp_full_match(field, '-?\d+\.\d+')) AS n_fraction,
    count(field) - n_whole - n_fraction AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_whole > 0 AND n_fraction = 0 THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    if(inferred_type = 'string' OR column_name = 'wealth2', 'categorical', 'numeric') AS column_role
FROM study_columns LEFT JOIN export_fields USING (column_name)
GROUP BY column_name
