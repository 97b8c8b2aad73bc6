-- Donors and occupied cells per programme.
SELECT programme, count(*) AS n_donors, count(DISTINCT cell_id) AS n_cells,
    count(*) / (SELECT count(*) FROM donors) AS share
FROM donors LEFT JOIN donor_cells USING (donor_id) LEFT JOIN mail_cells USING (cell_id)
GROUP BY programme
