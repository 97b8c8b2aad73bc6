-- uses: cleaned_records
-- Every donor's cleaned record.
SELECT
    donor_id, income, timelag, minramnt, hit, avggift, cardprom, malevet, localgov, stategov, fedgov,
    wealth2, eth7, eth10, eth11, afc1, afc2, afc3, afc4, afc5, afc6, vc1, vc2, vc3, vc4, numprm12, lastgift,
    numprom, age, homeownr, major, pepstrfl, gender, domain_code, mdmaud_r, mdmaud_f, mdmaud_a, mdmaud,
    lastdate, maxadate
FROM cleaned_records
WHERE update_id IS NULL
