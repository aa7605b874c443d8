-- uses: usable_properties
SELECT id_props, county, market, region__c, city, building_status, property_type_1, class, sale_status
FROM usable_properties
