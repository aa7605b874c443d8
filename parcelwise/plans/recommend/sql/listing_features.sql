-- The features of each new, usable property under the fit of the known ones. Indicators that are 0 have no row.
-- uses: merge_property_deliveries, filled_measures, transformed_measures, property_indicators
WITH listings AS (
    SELECT * REPLACE (
        coalesce(try_cast(regexp_extract(substr(market, 8), '^ *([+-]?\d{1,9}) *$', 1) AS INT), 258)::VARCHAR AS market,
        try_cast(regexp_extract(substr(county, 8), '^ *([+-]?\d{1,9}) *$', 1) AS INT)::VARCHAR AS county,
        try_cast(regexp_extract(substr(city, 6), '^ *([+-]?\d{1,9}) *$', 1) AS INT)::VARCHAR AS city,
        coalesce(building_status, 'NotDefined') AS building_status,
        coalesce(property_type_1, 'NotDefined') AS property_type_1
    )
    FROM merge_property_deliveries WHERE state = 'inserted' AND kept
), raw AS (
    FROM listings UNPIVOT INCLUDE NULLS (given FOR measure IN (
        num_buildings, num_floors, occupancy_rate, price_per_sq_ft, sale_amount__c, size_acres, size_sf
    ))
), fine AS (
    SELECT measure, county::VARCHAR AS county, building_status, property_type_1, avg(given) AS fine_mean
    FROM filled_measures GROUP BY ALL
), coarse AS (
    SELECT measure, building_status, property_type_1, avg(after_fine) AS coarse_mean FROM filled_measures GROUP BY ALL
), donor AS (
    SELECT measure, avg(after_coarse) AS donor_mean FROM filled_measures
    WHERE property_type_1 = 'Other' AND measure IN ('occupancy_rate', 'sale_amount__c') GROUP BY ALL
), transformed AS (
    SELECT id_props, measure AS feature, coalesce(given, fine_mean, coarse_mean, donor_mean) AS x,
           CASE WHEN measure = 'occupancy_rate' THEN if(x >= 0, pow(x, 2 / 3), NULL)
                WHEN measure IN ('size_acres', 'size_sf') THEN ln(1 + abs(x))
                WHEN x > -1 THEN ln(1 + x) END AS value
    FROM raw
    LEFT JOIN fine USING (measure, county, building_status, property_type_1)
    LEFT JOIN coarse USING (measure, building_status, property_type_1)
    LEFT JOIN donor USING (measure)
), bounds AS (
    SELECT feature, min(value) AS low, max(value) AS high FROM transformed_measures GROUP BY feature
), indicators AS (
    SELECT id_props, source_column || '_' || value AS feature
    FROM listings UNPIVOT (value FOR source_column IN (
        class, sale_status, region__c, building_status, property_type_1, county, city, market
    ))
)
SELECT id_props, feature, (value - low) / coalesce(nullif(high - low, 0), 1) AS value
FROM transformed LEFT JOIN bounds USING (feature)
UNION ALL SELECT id_props, 'portfolio', portfolio::INT FROM listings
UNION ALL SELECT id_props, feature, 1 FROM indicators SEMI JOIN property_indicators USING (feature)
