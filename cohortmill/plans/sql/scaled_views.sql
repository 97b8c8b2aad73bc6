-- uses: feature_views
-- The numeric features of both views, standardised among the donors who have them all.
WITH complete AS (
    SELECT
        donor_id, income, minramnt, avggift, cardprom, numprm12, lastgift, major,
        malevet, localgov, stategov, fedgov, afc4, afc5, afc6, vc1, vc2, vc3, vc4, age
    FROM feature_views
)
SELECT
    donor_id,
    coalesce(
        (COLUMNS(* EXCLUDE donor_id) - avg(COLUMNS(* EXCLUDE donor_id)) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE donor_id)) OVER (), 0),
        0
    )
FROM complete
WHERE COLUMNS(*) IS NOT NULL
