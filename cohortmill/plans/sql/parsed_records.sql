-- uses: present_records
-- Records with their dates parsed and the age reached in 2020.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(lastdate, '\d{4}-\d\d-\d\d') AND lastdate >= '0001'
            THEN try_cast(lastdate AS DATE) END AS lastdate,
        CASE WHEN regexp_full_match(maxadate, '\d{4}-\d\d-\d\d') AND maxadate >= '0001'
            THEN try_cast(maxadate AS DATE) END AS maxadate
    ),
    (2020 - year(CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001'
        THEN try_cast(dob AS DATE) END))::DOUBLE AS age
FROM present_records
