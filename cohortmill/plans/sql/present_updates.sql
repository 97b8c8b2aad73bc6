-- uses: present_records
-- Each update once, with every missing value as null.
SELECT * FROM present_records WHERE update_id IS NOT NULL
