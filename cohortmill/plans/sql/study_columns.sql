-- The study columns with their place in the table, and whether they hold numbers.
SELECT column_name, place, column_name NOT IN (
    'pvastate', 'domain_code', 'homeownr', 'gender', 'major', 'veterans', 'pepstrfl', 'pcowners',
    'mdmaud_r', 'mdmaud_f', 'mdmaud_a', 'mdmaud', 'lastdate', 'maxadate', 'dob'
) AS is_measure
FROM unnest([
    'income', 'timelag', 'minramnt', 'hit', 'avggift', 'cardprom', 'pvastate', 'domain_code', 'malevet',
    'localgov', 'stategov', 'fedgov', 'homeownr', 'wealth2', 'gender', 'major', 'veterans', 'pepstrfl',
    'eth7', 'eth10', 'eth11', 'afc1', 'afc2', 'afc3', 'afc4', 'afc5', 'afc6', 'vc1', 'vc2', 'vc3', 'vc4',
    'numprm12', 'pcowners', 'lastgift', 'mdmaud_r', 'mdmaud_f', 'mdmaud_a', 'mdmaud', 'lastdate', 'numprom',
    'maxadate', 'dob'
]) WITH ORDINALITY AS listed (column_name, place)
