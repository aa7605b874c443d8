-- uses: filled_measures
FROM (
    SELECT 'fine' AS level, county, building_status, property_type_1, count(*) AS properties, measure,
           avg(given) AS mean
    FROM filled_measures WHERE county IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'coarse', NULL, building_status, property_type_1, count(*), measure, avg(after_fine)
    FROM filled_measures GROUP BY ALL
) PIVOT (max(mean) FOR measure IN (
    num_buildings, num_floors, occupancy_rate, price_per_sq_ft, sale_amount__c, size_acres, size_sf
))
