-- uses: feature_views
-- Spearman's coefficient for each pair of Social features.
WITH features AS (
    SELECT
        donor_id, malevet, localgov, stategov, fedgov, afc4, afc5, afc6, vc1, vc2, vc3, vc4, age, homeownr,
        pepstrfl, male, other, domain_u, domain_s, domain_t, domain_r, domain_c
    FROM feature_views
),
complete AS (FROM features WHERE COLUMNS(*) IS NOT NULL),
ranks AS (
    SELECT
        donor_id,
        feature,
        rank() OVER (PARTITION BY feature ORDER BY value)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS place
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE donor_id) INTO NAME feature VALUE value)
),
coefficients AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.place, b.place) AS rho
    FROM ranks a JOIN ranks b ON a.donor_id = b.donor_id AND a.feature < b.feature
    GROUP BY ALL
),
names AS (SELECT column_name AS feature FROM (DESCRIBE SELECT * EXCLUDE donor_id FROM features)),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a JOIN names b ON a.feature < b.feature)
SELECT feature_a, feature_b, if(isfinite(rho), rho, NULL) AS rho, (SELECT count(*) FROM complete) AS n_donors
FROM pairs LEFT JOIN coefficients USING (feature_a, feature_b)
