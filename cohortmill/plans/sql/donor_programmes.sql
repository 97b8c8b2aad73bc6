-- The cell and programme of each donor who has a programme.
SELECT donor_id, cell_id, programme
FROM donors JOIN donor_cells USING (donor_id) JOIN mail_cells USING (cell_id)
WHERE programme IS NOT NULL
