-- uses: nearest_accounts, interaction_weights, surviving_catalogue
SELECT n.id_accs, neighbour_id, id_props, weight
FROM nearest_accounts n
JOIN interaction_weights w ON w.id_accs = neighbour_id
SEMI JOIN surviving_catalogue USING (id_props)
