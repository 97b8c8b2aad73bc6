-- uses: present_records
-- The master, with every missing value as null.
SELECT * FROM present_records WHERE update_id IS NULL
