-- uses: parsed_records
-- One row with the statistic that fills each treated column.
WITH master AS (SELECT * FROM parsed_records WHERE update_id IS NULL)
SELECT
    (SELECT least(greatest(avg(income), min(income)), max(income)) FROM master) AS income,
    (SELECT median(timelag) FROM master) AS timelag,
    (SELECT median(age) FROM master) AS age,
    (SELECT wealth2 FROM master WHERE wealth2 IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS wealth2,
    (SELECT homeownr FROM master WHERE homeownr IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS homeownr,
    (SELECT gender FROM master WHERE gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS gender,
    (SELECT domain_code FROM master WHERE domain_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC,
        1 LIMIT 1) AS domain_code
