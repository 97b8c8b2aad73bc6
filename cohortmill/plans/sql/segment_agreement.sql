-- uses: kmeans_assign
-- The adjusted Rand index and purity between mailing cells and nearest centres.
WITH cells AS (
    SELECT cell_id, centre_id, count(*) AS n FROM kmeans_assign JOIN donor_cells USING (donor_id)
    WHERE cell_id IS NOT NULL AND centre_id IS NOT NULL
    GROUP BY ALL
),
by_cell AS (SELECT sum(n) AS n FROM cells GROUP BY cell_id),
by_centre AS (SELECT sum(n) AS n, max(n) AS largest FROM cells GROUP BY centre_id),
sums AS (
    SELECT
        (SELECT coalesce(sum(n), 0)::BIGINT FROM cells) AS n_donors,
        (SELECT sum(n * (n - 1) / 2) FROM cells) AS in_both,
        (SELECT sum(n * (n - 1) / 2) FROM by_cell) AS in_cell,
        (SELECT sum(n * (n - 1) / 2) FROM by_centre) AS in_centre
),
chance AS (SELECT *, in_cell * in_centre / nullif(n_donors * (n_donors - 1) / 2, 0) AS expected FROM sums)
SELECT
    n_donors,
    (SELECT count(*) FROM by_cell) AS n_cells,
    (SELECT count(*) FROM by_centre) AS n_centres,
    (in_both - expected) / nullif((in_cell + in_centre) / 2 - expected, 0) AS adjusted_rand,
    (SELECT sum(largest) FROM by_centre) / n_donors AS purity
FROM chance
