-- uses: property_catalogue, ranked_fallback
SELECT id_props, count(*) AS freq,
       id_props IN (SELECT id_props FROM property_catalogue) AS in_catalogue,
       id_props IN (SELECT id_props FROM ranked_fallback) AS is_fallback
FROM deal_properties
WHERE id_props IS NOT NULL
GROUP BY id_props
