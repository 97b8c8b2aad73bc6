-- uses: tested_values
-- Whether each donor breaches a five-sigma limit, and which.
SELECT
    donor_id,
    bool_or(is_breach)::INT AS outlier_uni,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (is_breach), '') AS breached
FROM tested_values
GROUP BY donor_id
