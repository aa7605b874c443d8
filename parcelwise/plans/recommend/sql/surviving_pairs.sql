-- uses: property_pairs, surviving_catalogue
FROM property_pairs
WHERE id_props IN (SELECT id_props FROM surviving_catalogue) AND other_id IN (SELECT id_props FROM surviving_catalogue)
