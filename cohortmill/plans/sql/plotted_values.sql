-- uses: clean_donors
-- The non-null cleaned values of the plotted columns.
SELECT column_name, if(column_name IN ('eth7', 'eth10'), (value > 0)::DOUBLE, value) AS value
FROM clean_donors UNPIVOT (value FOR column_name IN (
    income, timelag, minramnt, hit, avggift, cardprom, malevet, localgov, fedgov, eth7, eth10, eth11, afc1,
    afc2, afc3, afc4, afc5, afc6, vc1, vc2, vc3, vc4, numprm12, lastgift, numprom, age
))
