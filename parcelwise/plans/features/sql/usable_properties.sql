-- uses: finite_properties, screen_sparse_properties, property_location_codes
SELECT p.* REPLACE (
    coalesce(c.market, 258) AS market, c.county AS county, c.city AS city,
    coalesce(building_status, 'NotDefined') AS building_status,
    coalesce(property_type_1, 'NotDefined') AS property_type_1
)
FROM finite_properties p
JOIN screen_sparse_properties USING (id_props)
JOIN property_location_codes c USING (id_props)
WHERE kept
