-- uses: present_updates
-- Missing values per day of change and watched column.
SELECT change_day, column_name, count(*) AS n_updates, count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing >= 40 * n_updates AS is_sparse
FROM (SELECT coalesce(changed_at, received_at)::DATE AS change_day, COLUMNS(*) IS NULL FROM present_updates)
UNPIVOT (is_missing FOR column_name IN (
    income, timelag, dob, homeownr, gender, domain_code, minramnt, lastgift, cardprom, numprm12, afc4, afc5, fedgov, vc1
))
GROUP BY change_day, column_name
