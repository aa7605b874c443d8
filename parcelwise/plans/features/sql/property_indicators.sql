-- The indicators that are 1 for each usable property.
-- uses: usable_properties
SELECT id_props, source_column, value, source_column || '_' || value AS feature
FROM (
    SELECT id_props, class, sale_status, region__c, building_status, property_type_1,
           county::VARCHAR AS county, city::VARCHAR AS city, market::VARCHAR AS market
    FROM usable_properties
) UNPIVOT (value FOR source_column IN (COLUMNS(* EXCLUDE id_props)))
