-- uses: present_updates
-- Each donor's newest update.
SELECT * FROM present_updates
WHERE donor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
