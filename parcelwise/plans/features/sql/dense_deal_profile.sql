-- The deal profile with a 0 for every category that a property never met.
-- uses: deal_profile, deal_indicators
SELECT id_props, feature, coalesce(value, 0) AS value
FROM (SELECT DISTINCT id_props FROM deal_profile)
CROSS JOIN (SELECT feature FROM deal_profile UNION SELECT feature FROM deal_indicators)
LEFT JOIN deal_profile USING (id_props, feature)
