-- uses: parsed_records
SELECT record_no, status, f[1]::BIGINT AS id_props, f[2] AS market, f[3] AS county, f[4] AS city, f[5] AS region__c,
       f[6] AS building_status, f[7] AS property_type_1, f[8] AS class, f[9] AS sale_status,
       f[10]::BOOLEAN AS portfolio, f[11]::DOUBLE AS num_buildings, f[12]::DOUBLE AS num_floors,
       f[13]::DOUBLE AS occupancy_rate, f[14]::DOUBLE AS price_per_sq_ft, f[15]::DOUBLE AS sale_amount__c,
       f[16]::DOUBLE AS size_acres, f[17]::DOUBLE AS size_sf, f[18]::BIGINT AS id_deals,
       f[19]::DOUBLE AS building_tax_expenses, f[20]::BIGINT AS num_parking_spaces, f[21]::DOUBLE AS price_per_unit,
       f[22]::BIGINT AS size_units, f[23] AS sale_date__c, f[24]::INT AS year_built
FROM parsed_records
WHERE kind = 'properties'
