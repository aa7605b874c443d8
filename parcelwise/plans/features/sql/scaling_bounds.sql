-- uses: account_numbers, deal_date_parts, transformed_measures, dense_deal_profile, scaled_feature_names
SELECT job, feature, min(value) AS min_value, max(value) AS max_value, count(value) AS value_count
FROM (
    SELECT 'account_features' AS job, feature, value FROM account_numbers WHERE origin = 'exported'
    UNION ALL SELECT 'opportunity_features', 'closedate_year', year FROM deal_date_parts WHERE date_column = 'closedate'
    UNION ALL SELECT 'property_features', feature, value FROM transformed_measures
    UNION ALL SELECT 'deal_features', feature, value FROM dense_deal_profile
    UNION ALL SELECT job, feature, NULL FROM scaled_feature_names
)
GROUP BY ALL
