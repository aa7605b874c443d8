-- uses: default_suggestions, nearest_accounts, interaction_weights, propagated_scores
WITH support AS (
    SELECT n.*, id_props, true AS holds FROM nearest_accounts n JOIN interaction_weights w ON w.id_accs = neighbour_id
    UNION ALL
    SELECT n.*, id_props, false
    FROM nearest_accounts n JOIN propagated_scores p ON p.id_accs = neighbour_id AND neighbour_id < n.id_accs
)
SELECT d.id_accs, d.id_props AS id_prop,
       CASE bool_or(holds) WHEN true THEN 'held' WHEN false THEN 'inherited' ELSE 'popular' END AS reason,
       count(neighbour_id) AS supporters,
       arg_min(neighbour_id, rank) AS best_neighbour, arg_min(similarity, rank) AS similarity
FROM default_suggestions d
LEFT JOIN support s ON s.id_accs = d.id_accs AND s.id_props = d.id_props AND source = 'neighbour'
GROUP BY d.id_accs, d.id_props
