-- uses: cleaned_records, sigma_outliers
-- The prepared features of the donors who pass the five-sigma screen.
SELECT
    donor_id, row_number() OVER (ORDER BY donor_id) - 1 AS row_no,
    income, timelag, minramnt, hit, avggift, cardprom, malevet, localgov, stategov, fedgov, afc4, afc5,
    afc6, vc1, vc2, vc3, vc4, numprm12, lastgift, numprom, age, wealth2, homeownr, major, pepstrfl,
    lastdate, maxadate, mdmaud_r_c, mdmaud_r_l, mdmaud_r_d, mdmaud_r_i, mdmaud_f_1, mdmaud_f_2, mdmaud_f_5,
    mdmaud_a_l, mdmaud_a_c, mdmaud_a_m, mdmaud_a_t, male, other, domain_u, domain_s, domain_t, domain_r,
    domain_c
FROM cleaned_records JOIN sigma_outliers USING (donor_id)
WHERE update_id IS NULL AND outlier_uni = 0
