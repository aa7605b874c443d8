-- uses: property_catalogue, usable_properties, property_numbers, deal_features
SELECT id_props, market, freq, portfolio::INT AS portfolio, measures.* EXCLUDE id_props, deals.* EXCLUDE id_props
FROM property_catalogue
JOIN usable_properties USING (id_props)
JOIN (
    FROM property_numbers PIVOT (max(value) FOR feature IN (
        num_buildings, num_floors, occupancy_rate, price_per_sq_ft, sale_amount__c, size_acres, size_sf
    ))
) measures USING (id_props)
JOIN (
    FROM deal_features PIVOT (max(value) FOR feature IN (
        id_deals AS deal_links, best_initial_bid AS deal_bid, deal_update_flag AS deal_updates
    ))
) deals USING (id_props)
