-- uses: accepted_lines, donor_csv_rejects
-- The receipt of each file.
SELECT
    file_name, count(donor_id) AS n_accepted, count(*) - n_accepted AS n_rejected,
    count(DISTINCT donor_id) AS n_donors, coalesce(sum(lastgift), 0) AS sum_lastgift
FROM (
    SELECT file_name, fields[1]::BIGINT AS donor_id, fields[38]::DOUBLE AS lastgift FROM accepted_lines
    UNION ALL SELECT file_name, NULL, NULL FROM donor_csv_rejects
)
GROUP BY file_name
