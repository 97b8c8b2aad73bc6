-- Master records (without update_id) and distinct updates, with every missing value as null.
SELECT
    donor_id, update_id, changed_at, received_at, list_id,
    list_filter(
        [COLUMNS('^(income|timelag|minramnt|hit|.*gift|.*prom|numprm12|malevet|.*gov|wealth2|(eth|afc|vc)\d+)$')],
        lambda number: isfinite(number)
    )[1],
    list_filter(
        [COLUMNS('^(pvastate|domain_code|.*ownr|gender|major|veterans|pepstrfl|pcowners|mdmaud.*|.*date|dob)$')],
        lambda code: regexp_matches(code, '[^\s\v\x{85}\p{Z}]')
    )[1]
FROM (FROM donors UNION ALL BY NAME SELECT DISTINCT ON (update_id) * FROM donor_updates)
