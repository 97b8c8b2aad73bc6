-- uses: measure_values, tested_values
-- Every updated value above the master's five-sigma limit.
SELECT update_id, column_name, donor_id, value AS observed, upper_limit
FROM measure_values JOIN (SELECT DISTINCT column_name, upper_limit FROM tested_values WHERE varies) USING (column_name)
WHERE update_id IS NOT NULL AND value > upper_limit
