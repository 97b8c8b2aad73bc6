-- uses: cleaned_records
-- The records that have all giving features once income is filled, in the master's standard units.
WITH complete AS (
    SELECT donor_id, update_id, feature, raw,
        list_position(['income', 'minramnt', 'lastgift', 'cardprom', 'numprm12'], feature) AS place
    FROM (FROM cleaned_records WHERE income + minramnt + lastgift + cardprom + numprm12 IS NOT NULL)
    UNPIVOT (raw FOR feature IN (income, minramnt, lastgift, cardprom, numprm12))
),
scaler AS (SELECT feature, avg(raw) AS mean, stddev_pop(raw) AS deviation
    FROM complete WHERE update_id IS NULL GROUP BY 1)
SELECT
    donor_id, update_id, list(feature ORDER BY place) AS features, list(raw ORDER BY place) AS raw,
    list(if(deviation = 0, 0, (raw - mean) / deviation) ORDER BY place) AS point
FROM complete JOIN scaler USING (feature)
GROUP BY ALL
