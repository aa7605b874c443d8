-- uses: filled_measures
SELECT id_props, measure AS feature,
       CASE WHEN measure = 'occupancy_rate' THEN if(filled >= 0, pow(filled, 2 / 3), NULL)
            WHEN measure IN ('size_acres', 'size_sf') THEN ln(1 + abs(filled))
            WHEN filled > -1 THEN ln(1 + filled) END AS value
FROM filled_measures
