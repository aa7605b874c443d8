-- uses: filled_measures
FROM (SELECT id_props, building_status, property_type_1, measure, filled FROM filled_measures)
PIVOT (max(filled) FOR measure IN (
    num_buildings, num_floors, occupancy_rate, price_per_sq_ft, sale_amount__c, size_acres, size_sf
))
