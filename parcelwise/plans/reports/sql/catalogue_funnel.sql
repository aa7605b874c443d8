-- uses: screen_sparse_properties, property_catalogue, surviving_catalogue, neighbour_scores, default_suggestions
SELECT coalesce(property_type_1, 'NotDefined') AS property_type_1,
       count(*) AS total,
       count(*) FILTER (kept) AS kept,
       count(*) FILTER (id_props IN (SELECT id_props FROM property_catalogue)) AS in_catalogue,
       count(*) FILTER (id_props IN (SELECT id_props FROM surviving_catalogue)) AS surviving,
       count(*) FILTER (id_props IN (SELECT id_props FROM neighbour_scores)) AS candidate,
       count(*) FILTER (id_props IN (SELECT id_props FROM default_suggestions WHERE source = 'neighbour')) AS suggested
FROM properties JOIN screen_sparse_properties USING (id_props)
GROUP BY 1
