-- uses: clean_donors
-- Each donor's value in the columns of the five-sigma screen, beside the column's limit.
WITH tested AS (
    FROM unnest([
        'timelag', 'minramnt', 'hit', 'avggift', 'malevet', 'localgov', 'fedgov', 'afc4', 'afc6', 'numprm12',
        'lastgift'
    ]) WITH ORDINALITY AS listed (column_name, place)
),
cells AS (
    FROM clean_donors UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        timelag, minramnt, hit, avggift, malevet, localgov, fedgov, afc4, afc6, numprm12, lastgift
    ))
)
SELECT
    donor_id, column_name, place, value,
    avg(value) OVER same_column + 5 * stddev_samp(value) OVER same_column AS upper_limit,
    min(value) OVER same_column < max(value) OVER same_column AS varies,
    coalesce(varies AND value > upper_limit, false) AS is_breach
FROM cells JOIN tested USING (column_name)
WINDOW same_column AS (PARTITION BY column_name)
