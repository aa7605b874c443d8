-- uses: property_catalogue
SELECT id_props, freq, row_number() OVER (ORDER BY freq DESC, id_props)::INT AS rank
FROM property_catalogue
QUALIFY rank <= 2
