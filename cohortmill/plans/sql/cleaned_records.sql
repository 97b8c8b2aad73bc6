-- uses: parsed_records, master_fills
-- Records filled with the master's statistics, recoded and encoded.
SELECT
    *,
    if(mdmaud_r = 'C', 3, 0) AS mdmaud_r_c,
    if(mdmaud_r = 'L', 2, 0) AS mdmaud_r_l,
    if(mdmaud_r = 'D', 1, 0) AS mdmaud_r_d,
    if(mdmaud_r = 'I', 1, 0) AS mdmaud_r_i,
    if(mdmaud_f = '1', 1, 0) AS mdmaud_f_1,
    if(mdmaud_f = '2', 2, 0) AS mdmaud_f_2,
    if(mdmaud_f = '5', 3, 0) AS mdmaud_f_5,
    if(mdmaud_a = 'L', 1, 0) AS mdmaud_a_l,
    if(mdmaud_a = 'C', 2, 0) AS mdmaud_a_c,
    if(mdmaud_a = 'M', 3, 0) AS mdmaud_a_m,
    if(mdmaud_a = 'T', 4, 0) AS mdmaud_a_t,
    if(gender = 'M', 1, 0) AS male,
    if(gender = 'O', 1, 0) AS other,
    if(domain_code IN ('U1', 'U2', 'U3', 'U4'), 1, 0) AS domain_u,
    if(domain_code IN ('S1', 'S2', 'S3'), 1, 0) AS domain_s,
    if(domain_code IN ('T1', 'T2', 'T3'), 1, 0) AS domain_t,
    if(domain_code IN ('R1', 'R2', 'R3'), 1, 0) AS domain_r,
    if(domain_code IN ('C1', 'C2', 'C3'), 1, 0) AS domain_c
FROM (
    SELECT r.* REPLACE (
        coalesce(r.income, f.income) AS income,
        coalesce(r.timelag, f.timelag) AS timelag,
        coalesce(r.age, f.age) AS age,
        coalesce(r.wealth2, f.wealth2) AS wealth2,
        coalesce(r.domain_code, f.domain_code) AS domain_code,
        CASE coalesce(r.homeownr, f.homeownr) WHEN 'H' THEN 1 WHEN 'U' THEN 0 END AS homeownr,
        CASE WHEN r.major = 'X' THEN 1 WHEN r.major IS NULL THEN 0 END AS major,
        CASE WHEN r.pepstrfl = 'X' THEN 1 WHEN r.pepstrfl IS NULL THEN 0 END AS pepstrfl,
        if(coalesce(r.gender, f.gender) IN ('C', 'J', 'U', 'A'), 'O', coalesce(r.gender, f.gender)) AS gender
    )
    FROM parsed_records r, master_fills f
)
