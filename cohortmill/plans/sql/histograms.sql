-- uses: plotted_values
-- Equal-width bins by the Freedman-Diaconis rule.
WITH shapes AS (
    SELECT
        column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        least(CASE WHEN lo = hi THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
            ELSE ceil((hi - lo) / (2 * iqr / pow(n, 1 / 3))) END, 50)::INT AS b
    FROM plotted_values
    GROUP BY column_name
),
placed AS (
    SELECT column_name, if(lo = hi, 0, least(floor((value - lo) * b / (hi - lo)), b - 1)) AS bin_no, count(*) AS members
    FROM plotted_values JOIN shapes USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    bins.bin_no::INT AS bin_no,
    lo + bins.bin_no * (hi - lo) / b AS bin_low,
    lo + (bins.bin_no + 1) * (hi - lo) / b AS bin_high,
    coalesce(members, 0) AS n_values,
    n_values / n / nullif((hi - lo) / b, 0) AS density
FROM (SELECT *, unnest(range(b)) AS bin_no FROM shapes) bins LEFT JOIN placed USING (column_name, bin_no)
