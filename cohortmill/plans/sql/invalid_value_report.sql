-- uses: present_donors
-- Each unknown code and unreadable date, with the donors who hold it.
SELECT
    column_name,
    bad_value,
    if(column_name IN ('dob', 'lastdate', 'maxadate'), 'bad_date', 'unknown_code') AS problem,
    count(*) AS n_donors,
    min(donor_id) AS first_donor_id
FROM present_donors UNPIVOT (bad_value FOR column_name IN (
    homeownr, major, pepstrfl, gender, domain_code, mdmaud_r, mdmaud_f, mdmaud_a, dob, lastdate, maxadate
))
WHERE NOT CASE column_name
    WHEN 'homeownr' THEN bad_value IN ('H', 'U')
    WHEN 'major' THEN bad_value = 'X'
    WHEN 'pepstrfl' THEN bad_value = 'X'
    WHEN 'gender' THEN bad_value IN ('F', 'M', 'C', 'J', 'U', 'A')
    WHEN 'domain_code' THEN regexp_full_match(bad_value, 'U[1-4]|[STRC][1-3]')
    WHEN 'mdmaud_r' THEN bad_value IN ('C', 'L', 'D', 'I', 'X')
    WHEN 'mdmaud_f' THEN bad_value IN ('1', '2', '5', 'X')
    WHEN 'mdmaud_a' THEN bad_value IN ('L', 'C', 'M', 'T', 'X')
    ELSE regexp_full_match(bad_value, '\d{4}-\d\d-\d\d') AND bad_value >= '0001'
        AND try_cast(bad_value AS DATE) IS NOT NULL
END
GROUP BY ALL
