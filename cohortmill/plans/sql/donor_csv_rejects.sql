-- uses: export_lines, export_fields
-- The lines that cannot be loaded, and why.
WITH bad_numbers AS (
    SELECT line_id, arg_min(column_name, place) AS column_name FROM export_fields
    WHERE is_measure AND NOT regexp_full_match(field, '-?\d+(\.\d+)?')
    GROUP BY line_id
)
SELECT
    line_id,
    file_name,
    CASE
        WHEN fields IS NULL THEN 'bad_shape'
        WHEN NOT regexp_full_match(coalesce(fields[1], ''), '\d{1,18}') THEN 'bad_id'
        WHEN column_name IS NOT NULL THEN 'bad_number'
    END AS reason,
    if(reason = 'bad_id', 'donor_id', column_name) AS bad_column,
    line_text
FROM export_lines LEFT JOIN bad_numbers USING (line_id)
WHERE reason IS NOT NULL
