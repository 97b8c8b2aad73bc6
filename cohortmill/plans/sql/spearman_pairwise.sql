-- uses: measure_values
-- Spearman's coefficient for each ordered pair of giving columns, over the donors who have both.
WITH recorded AS (
    SELECT donor_id, column_name, value FROM measure_values
    WHERE update_id IS NULL AND column_name IN (
        'income', 'wealth2', 'timelag', 'minramnt', 'avggift', 'lastgift', 'cardprom', 'numprom', 'numprm12', 'hit'
    )
),
pairs AS (
    SELECT a.column_name AS feature_a, b.column_name AS feature_b, a.value AS x, b.value AS y,
        x + y IS NOT NULL AS has_both
    FROM recorded a JOIN recorded b USING (donor_id)
),
ranks AS (
    SELECT
        feature_a, feature_b, has_both,
        rank() OVER (pair ORDER BY x) - rank() OVER (pair ORDER BY x DESC) AS rank_x,
        rank() OVER (pair ORDER BY y) - rank() OVER (pair ORDER BY y DESC) AS rank_y
    FROM pairs
    WINDOW pair AS (PARTITION BY feature_a, feature_b, has_both)
),
matrix AS (
    SELECT feature_a, feature_b, corr(rank_x, rank_y) FILTER (has_both) AS rho, count(*) FILTER (has_both) AS n_donors
    FROM ranks
    GROUP BY ALL
)
SELECT * REPLACE (if(isfinite(rho), rho, NULL) AS rho) FROM matrix
