-- uses: present_donors, newest_updates
-- Every donor's current record.
SELECT
    donor_id, update_id,
    CASE WHEN update_id IS NULL THEN 'untouched' WHEN donor_id IN (SELECT donor_id FROM donors) THEN 'updated'
        ELSE 'inserted' END AS outcome,
    income, timelag, minramnt, hit, avggift, cardprom, pvastate, domain_code, malevet, localgov, stategov,
    fedgov, homeownr, wealth2, gender, major, veterans, pepstrfl, eth7, eth10, eth11, afc1, afc2, afc3,
    afc4, afc5, afc6, vc1, vc2, vc3, vc4, numprm12, pcowners, lastgift, mdmaud_r, mdmaud_f, mdmaud_a,
    mdmaud, lastdate, numprom, maxadate, dob
FROM (FROM newest_updates UNION ALL FROM present_donors ANTI JOIN newest_updates USING (donor_id))
