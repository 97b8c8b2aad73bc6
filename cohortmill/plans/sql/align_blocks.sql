-- uses: present_donors, newest_updates
-- Master, stored label and newest update of every donor in any of them.
SELECT
    donor_id, m.donor_id IS NOT NULL AS in_master, c.donor_id IS NOT NULL AS in_cells,
    u.donor_id IS NOT NULL AS in_updates,
    m.lastgift, c.cell_id, u.update_id, u.lastgift AS new_lastgift
FROM present_donors m FULL JOIN donor_cells c USING (donor_id) FULL JOIN newest_updates u USING (donor_id)
