-- uses: value_points, donor_programmes
-- The mean silhouette of each programme, by squared Euclidean distance.
WITH members AS (
    SELECT donor_id, programme, unnest(features) AS feature, unnest(point) AS x
    FROM value_points JOIN donor_programmes USING (donor_id)
    WHERE update_id IS NULL
),
shapes AS (SELECT programme AS target, feature, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance
    FROM members GROUP BY ALL),
distances AS (
    SELECT donor_id, programme, target, n, sum(pow(x - mean, 2) + variance) AS distance
    FROM members JOIN shapes USING (feature)
    GROUP BY ALL
),
scores AS (
    SELECT
        programme,
        min(distance * n / (n - 1)) FILTER (target = programme AND n > 1) AS a,
        min(distance) FILTER (target != programme) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM distances
    GROUP BY donor_id, programme
)
SELECT programme, count(*) AS n_donors, avg(score) AS silhouette, count(*) FILTER (score < 0) AS n_misplaced
FROM scores
GROUP BY programme
