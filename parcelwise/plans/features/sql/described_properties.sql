-- uses: finite_properties, usable_properties
FROM finite_properties SEMI JOIN usable_properties USING (id_props)
