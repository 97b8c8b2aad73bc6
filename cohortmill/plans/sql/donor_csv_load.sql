-- uses: accepted_lines
-- The typed record of every line that can be loaded.
SELECT
    fields[1]::BIGINT AS donor_id, fields[5]::DOUBLE AS income, fields[6]::DOUBLE AS timelag,
    fields[7]::DOUBLE AS minramnt, fields[8]::DOUBLE AS hit, fields[9]::DOUBLE AS avggift,
    fields[10]::DOUBLE AS cardprom, fields[11] AS pvastate, fields[12] AS domain_code,
    fields[13]::DOUBLE AS malevet, fields[14]::DOUBLE AS localgov, fields[15]::DOUBLE AS stategov,
    fields[16]::DOUBLE AS fedgov, fields[17] AS homeownr, fields[18]::DOUBLE AS wealth2,
    fields[19] AS gender, fields[20] AS major, fields[21] AS veterans, fields[22] AS pepstrfl,
    fields[23]::DOUBLE AS eth7, fields[24]::DOUBLE AS eth10, fields[25]::DOUBLE AS eth11,
    fields[26]::DOUBLE AS afc1, fields[27]::DOUBLE AS afc2, fields[28]::DOUBLE AS afc3,
    fields[29]::DOUBLE AS afc4, fields[30]::DOUBLE AS afc5, fields[31]::DOUBLE AS afc6,
    fields[32]::DOUBLE AS vc1, fields[33]::DOUBLE AS vc2, fields[34]::DOUBLE AS vc3,
    fields[35]::DOUBLE AS vc4, fields[36]::DOUBLE AS numprm12, fields[37] AS pcowners,
    fields[38]::DOUBLE AS lastgift, fields[39] AS mdmaud_r, fields[40] AS mdmaud_f, fields[41] AS mdmaud_a,
    fields[42] AS mdmaud, fields[43] AS lastdate, fields[44]::DOUBLE AS numprom, fields[45] AS maxadate,
    fields[46] AS dob
FROM accepted_lines
