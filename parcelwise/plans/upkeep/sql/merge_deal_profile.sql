-- uses: ingest_opportunity_csv, deal_profile
WITH merged AS (
    FROM (FROM opportunities UNION ALL BY NAME FROM ingest_opportunity_csv WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY id_deals ORDER BY record_no DESC NULLS LAST) = 1
), entries AS (
    SELECT id_props,
           unnest(['id_deals', 'best_initial_bid', 'deal_update_flag', 'fiscalquarter_' || fiscalquarter,
                   'deal_type_' || deal_type, 'platform_' || platform, 'property_group_' || property_group]) AS feature,
           unnest([1, if(isfinite(best_initial_bid), best_initial_bid, 0), if(deal_update_flag, 1, 0), 1, 1, 1, 1])
               AS amount
    FROM deal_properties JOIN merged USING (id_deals)
)
SELECT id_props, feature, if(feature = 'best_initial_bid', avg(amount), sum(amount)) AS value,
       any_value(deal_profile.value) AS old_value
FROM entries LEFT JOIN deal_profile USING (id_props, feature)
WHERE id_props IS NOT NULL AND feature IS NOT NULL
GROUP BY id_props, feature
