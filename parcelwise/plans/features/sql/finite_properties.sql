-- The properties with NaN and infinite numbers as null.
SELECT * REPLACE (
    if(isfinite(num_buildings), num_buildings, NULL) AS num_buildings,
    if(isfinite(num_floors), num_floors, NULL) AS num_floors,
    if(isfinite(occupancy_rate), occupancy_rate, NULL) AS occupancy_rate,
    if(isfinite(price_per_sq_ft), price_per_sq_ft, NULL) AS price_per_sq_ft,
    if(isfinite(sale_amount__c), sale_amount__c, NULL) AS sale_amount__c,
    if(isfinite(size_acres), size_acres, NULL) AS size_acres,
    if(isfinite(size_sf), size_sf, NULL) AS size_sf,
    if(isfinite(building_tax_expenses), building_tax_expenses, NULL) AS building_tax_expenses,
    if(isfinite(price_per_unit), price_per_unit, NULL) AS price_per_unit
)
FROM properties
