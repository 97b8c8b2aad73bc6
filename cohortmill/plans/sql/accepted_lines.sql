-- uses: export_lines, donor_csv_rejects
-- The lines that can be loaded.
SELECT * FROM export_lines ANTI JOIN donor_csv_rejects USING (line_id)
