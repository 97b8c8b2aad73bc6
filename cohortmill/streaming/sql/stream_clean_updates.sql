-- uses: cleaned_records
-- The prepared features of every update that names a donor.
SELECT
    update_id, donor_id, income, timelag, minramnt, hit, avggift, cardprom, malevet, localgov, stategov,
    fedgov, afc4, afc5, afc6, vc1, vc2, vc3, vc4, numprm12, lastgift, numprom, age, wealth2, homeownr,
    major, pepstrfl, lastdate, maxadate, mdmaud_r_c, mdmaud_r_l, mdmaud_r_d, mdmaud_r_i, mdmaud_f_1,
    mdmaud_f_2, mdmaud_f_5, mdmaud_a_l, mdmaud_a_c, mdmaud_a_m, mdmaud_a_t, male, other, domain_u, domain_s,
    domain_t, domain_r, domain_c
FROM cleaned_records
WHERE update_id IS NOT NULL AND donor_id IS NOT NULL
