-- uses: value_points
-- The two supplied value centres nearest to each complete record.
SELECT donor_id, update_id, found[1].centre_id AS centre_id, found[1].distance AS distance,
    found[2].centre_id AS runner_up_id
FROM (
    SELECT donor_id, update_id, list_sort(list_transform(
        (SELECT list({'id': centre_id, 'point': [income, minramnt, lastgift, cardprom, numprm12]}) FROM value_starts),
        lambda centre: {'distance': list_distance(point, centre.point), 'centre_id': centre.id}
    )) AS found
    FROM value_points
)
