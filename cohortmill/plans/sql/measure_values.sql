-- uses: present_records
-- One row per record and measure; the value is null where it is missing.
SELECT donor_id, update_id, changed_at, column_name, value
FROM present_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    income, timelag, minramnt, hit, avggift, cardprom, malevet, localgov, stategov, fedgov, wealth2, eth7,
    eth10, eth11, afc1, afc2, afc3, afc4, afc5, afc6, vc1, vc2, vc3, vc4, numprm12, lastgift, numprom
))
