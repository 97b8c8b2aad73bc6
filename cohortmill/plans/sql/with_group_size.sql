-- The size of each donor's mailing list.
SELECT donor_id, list_id, count(*) OVER (PARTITION BY list_id) AS group_size, group_size <= 200 AS is_small
FROM donors
