-- uses: present_donors, master_fills
-- Gaps filled from the donor's mailing list, else from the whole table.
WITH centres AS (SELECT list_id, avg(income) AS income, median(timelag) AS timelag FROM present_donors GROUP BY 1),
wealth AS (
    SELECT list_id, wealth2 FROM present_donors WHERE wealth2 IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY count(*) DESC, wealth2) = 1
),
domains AS (
    SELECT list_id, domain_code FROM present_donors WHERE domain_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY count(*) DESC, domain_code) = 1
)
SELECT
    d.donor_id,
    d.list_id,
    coalesce(d.income, centres.income, f.income) AS income,
    coalesce(d.timelag, centres.timelag, f.timelag) AS timelag,
    coalesce(d.wealth2, wealth.wealth2, f.wealth2) AS wealth2,
    coalesce(d.domain_code, domains.domain_code, f.domain_code) AS domain_code,
    (d.income IS NULL AND f.income IS NOT NULL)::INT + (d.timelag IS NULL AND f.timelag IS NOT NULL)::INT
        + (d.wealth2 IS NULL AND f.wealth2 IS NOT NULL)::INT
        + (d.domain_code IS NULL AND f.domain_code IS NOT NULL)::INT AS n_filled
FROM present_donors d
    LEFT JOIN centres USING (list_id) LEFT JOIN wealth USING (list_id) LEFT JOIN domains USING (list_id),
    master_fills f
