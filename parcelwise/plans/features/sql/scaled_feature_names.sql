-- The features that are scaled whatever the tables hold, and whether a logarithm or power comes first.
SELECT job, unnest(features) AS feature, transformed
FROM (VALUES
    ('account_features', true, [
        'active_deals', 'activity_count', 'num_deals_as_client', 'num_deals_as_investor', 'number_of_related_deals',
        'number_of_won_deals_as_client', 'number_of_properties', 'number_of_related_properties'
    ]),
    ('account_features', false, ['non_actives', 'number_of_failed_deals_as_client']),
    ('opportunity_features', false, ['closedate_year']),
    ('property_features', true, [
        'num_buildings', 'num_floors', 'occupancy_rate', 'price_per_sq_ft', 'sale_amount__c', 'size_acres', 'size_sf'
    ]),
    ('deal_features', false, ['id_deals', 'best_initial_bid', 'deal_update_flag'])
) names(job, transformed, features)
