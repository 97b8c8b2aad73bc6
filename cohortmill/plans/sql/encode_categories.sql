-- uses: cleaned_records
-- Every donor's indicators.
SELECT
    donor_id, mdmaud_r_c, mdmaud_r_l, mdmaud_r_d, mdmaud_r_i, mdmaud_f_1, mdmaud_f_2, mdmaud_f_5,
    mdmaud_a_l, mdmaud_a_c, mdmaud_a_m, mdmaud_a_t, male, other, domain_u, domain_s, domain_t, domain_r,
    domain_c
FROM cleaned_records
WHERE update_id IS NULL
