-- uses: present_donors
-- Each measure in population deviations from its mean.
WITH measures AS (
    SELECT
        donor_id, income, timelag, minramnt, hit, avggift, cardprom, malevet, localgov, stategov, fedgov, eth7,
        eth10, eth11, afc1, afc2, afc3, afc4, afc5, afc6, vc1, vc2, vc3, vc4, numprm12, lastgift, numprom
    FROM present_donors
)
SELECT
    donor_id,
    (COLUMNS(* EXCLUDE donor_id) - avg(COLUMNS(* EXCLUDE donor_id)) OVER ())
        / nullif(stddev_pop(COLUMNS(* EXCLUDE donor_id)) OVER (), 0)
FROM measures
