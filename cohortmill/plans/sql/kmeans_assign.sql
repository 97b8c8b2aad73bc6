-- uses: nearest_value_centres
-- Each donor's nearest and second nearest supplied value centre.
SELECT donor_id, centre_id, distance, runner_up_id
FROM donors LEFT JOIN (FROM nearest_value_centres WHERE update_id IS NULL) USING (donor_id)
