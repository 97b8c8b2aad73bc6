-- The CSV lines other than blank ones and headers, with their fields if they are well formed.
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){46}') THEN [
    CASE WHEN regexp_matches(field, '[^\s\v\x{85}\p{Z}]')
        AND field NOT IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan') THEN field END
    FOR field IN [
        if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
        FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ]
] END AS fields
FROM donor_export
WHERE regexp_matches(line_text, '[^\s\v\x{85}\p{Z}]') AND NOT regexp_matches(line_text, '^(donor_id|"donor_id")(,|$)')
