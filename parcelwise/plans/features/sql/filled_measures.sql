-- One row per usable property and measure, with its value before filling and after each of the three steps.
-- uses: usable_properties
WITH raw AS (
    SELECT id_props, county, building_status, property_type_1, measure, given
    FROM usable_properties UNPIVOT INCLUDE NULLS (given FOR measure IN (
        num_buildings, num_floors, occupancy_rate, price_per_sq_ft, sale_amount__c, size_acres, size_sf
    ))
), fine AS (
    SELECT *, coalesce(given, avg(given) FILTER (county IS NOT NULL)
                  OVER (PARTITION BY measure, county, building_status, property_type_1)) AS after_fine
    FROM raw
), coarse AS (
    SELECT *, coalesce(after_fine, avg(after_fine) OVER (PARTITION BY measure, building_status, property_type_1))
               AS after_coarse
    FROM fine
), donated AS (
    SELECT *, coalesce(after_coarse, avg(after_coarse)
                  FILTER (property_type_1 = 'Other' AND measure IN ('occupancy_rate', 'sale_amount__c'))
                  OVER (PARTITION BY measure)) AS after_other
    FROM coarse
)
-- The mean of equal values is that value, whatever rounding made of their sum.
SELECT *, if(after_other IS NOT NULL AND min(given) OVER w = max(given) OVER w, min(given) OVER w, after_other)
           AS filled
FROM donated
WINDOW w AS (PARTITION BY measure)
