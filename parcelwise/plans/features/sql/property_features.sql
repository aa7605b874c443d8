-- uses: property_numbers, property_indicators
FROM property_numbers
UNION ALL
SELECT id_props, feature, 1 FROM property_indicators
