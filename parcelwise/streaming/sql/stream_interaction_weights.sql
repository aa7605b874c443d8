-- uses: interaction_weights
SELECT id_accs, id_props, weight, min(acquired_at) AS first_acquired, max(acquired_at) AS last_acquired
FROM interaction_weights JOIN account_properties USING (id_accs, id_props)
GROUP BY ALL
