-- The frequency table of every categorical column.
SELECT
    column_name,
    code_value,
    count(*) AS n_donors,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code_value) AS value_rank
FROM donors UNPIVOT (code_value FOR column_name IN (
    pvastate, domain_code, homeownr, gender, major, veterans, pepstrfl, pcowners, mdmaud_r, mdmaud_f,
    mdmaud_a, mdmaud, chapter, tract
))
WHERE regexp_matches(code_value, '[^\s\v\x{85}\p{Z}]')
GROUP BY column_name, code_value
