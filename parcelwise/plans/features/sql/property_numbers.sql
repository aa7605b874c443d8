-- uses: transformed_measures, usable_properties
SELECT id_props, feature,
       (value - min(value) OVER w) / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS value
FROM transformed_measures
WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT id_props, 'portfolio', portfolio::INT FROM usable_properties
