-- uses: donor_programmes
-- Each category's share of a programme, and its lift over all programmes.
WITH counts AS (
    SELECT programme, column_name, if(regexp_matches(code, '[^\s\v\x{85}\p{Z}]'), code, '') AS code_value,
        count(*) AS n_donors
    FROM (FROM donors JOIN donor_programmes USING (donor_id))
    UNPIVOT INCLUDE NULLS (code FOR column_name IN (homeownr, gender, domain_code, major, pepstrfl, chapter))
    GROUP BY ALL
)
SELECT
    *,
    n_donors / sum(n_donors) OVER (PARTITION BY programme, column_name) AS share,
    share / (sum(n_donors) OVER (PARTITION BY column_name, code_value)
        / sum(n_donors) OVER (PARTITION BY column_name)) AS lift
FROM counts
