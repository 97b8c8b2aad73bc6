-- uses: present_donors
-- One row per donor and study column, saying whether the value is missing.
UNPIVOT (SELECT donor_id, list_id, COLUMNS(* EXCLUDE (donor_id, list_id, update_id, changed_at, received_at)) IS NULL
    FROM present_donors)
ON COLUMNS(* EXCLUDE (donor_id, list_id))
INTO NAME column_name VALUE is_missing
