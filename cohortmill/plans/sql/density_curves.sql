-- uses: plotted_values
-- Gaussian kernel densities at 200 points, with Scott's bandwidth.
WITH shapes AS (
    SELECT column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
        stddev_samp(value) * pow(n, -0.2) AS bandwidth
    FROM plotted_values
    GROUP BY column_name
    HAVING lo < hi
),
grid AS (
    SELECT *, lo - 3 * bandwidth + point_no * (hi - lo + 6 * bandwidth) / 199 AS grid_x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
),
curves AS (
    SELECT
        column_name, point_no, grid_x,
        sum(repeats * exp(-pow((grid_x - value) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi()))) AS density,
        bandwidth
    FROM grid JOIN (SELECT column_name, value, count(*) AS repeats FROM plotted_values GROUP BY ALL) USING (column_name)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
