-- uses: export_lines, study_columns
-- One row per well-formed line and study column.
SELECT line_id, column_name, place, is_measure, field
FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) - 4 AS place FROM export_lines)
    JOIN study_columns USING (place)
