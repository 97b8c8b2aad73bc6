-- uses: plotted_values
-- Quartiles, whiskers and the counts beyond them.
WITH boxes AS (
    SELECT
        column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
        quantile_cont(value, 0.75) AS q3,
        CASE
            WHEN column_name IN ('income', 'timelag', 'hit', 'avggift') THEN 1.5
            WHEN column_name = 'malevet' THEN 2.5
            WHEN column_name = 'minramnt' THEN 5
            WHEN column_name = 'localgov' THEN 7.5
            ELSE 7
        END * (q3 - q1) AS reach
    FROM plotted_values
    GROUP BY column_name
),
whiskers AS (
    SELECT
        column_name, count(*) AS n_values, q1, q2, q3,
        least(min(value) FILTER (value >= q1 - reach), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= q3 + reach), q3) AS whisker_high
    FROM plotted_values JOIN boxes USING (column_name)
    GROUP BY column_name, q1, q2, q3
)
SELECT whiskers.*, count(*) FILTER (value < whisker_low) AS n_below, count(*) FILTER (value > whisker_high) AS n_above
FROM whiskers JOIN plotted_values USING (column_name)
GROUP BY ALL
