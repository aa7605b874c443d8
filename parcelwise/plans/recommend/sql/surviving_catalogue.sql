-- uses: property_catalogue, interaction_weights, dissimilar_accounts
SELECT id_props, freq, count(id_accs) AS holders
FROM property_catalogue
LEFT JOIN interaction_weights USING (id_props)
LEFT JOIN dissimilar_accounts USING (id_accs)
GROUP BY id_props, freq
HAVING count(is_target) = 0
