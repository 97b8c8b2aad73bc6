-- uses: scaled_views, feature_views
-- Both views with standardised measures, and their flags as text.
SELECT
    donor_id,
    s.income, s.minramnt, s.avggift, s.cardprom, s.numprm12, s.lastgift, s.major,
    v.wealth2,
    v.major::VARCHAR AS major_donor,
    COLUMNS('^mdmaud_')::VARCHAR,
    s.malevet, s.localgov, s.stategov, s.fedgov, s.afc4, s.afc5, s.afc6, s.vc1, s.vc2, s.vc3, s.vc4, s.age,
    COLUMNS('^(homeownr|pepstrfl|male|other|domain_.)$')::VARCHAR
FROM scaled_views s JOIN feature_views v USING (donor_id)
