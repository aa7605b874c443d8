-- The weights of all known accounts, targets included.
-- uses: property_catalogue
SELECT id_accs, id_props, count(*) AS holdings, 1 + 10 * count(*) AS weight
FROM account_properties SEMI JOIN accounts USING (id_accs) SEMI JOIN property_catalogue USING (id_props)
GROUP BY id_accs, id_props
