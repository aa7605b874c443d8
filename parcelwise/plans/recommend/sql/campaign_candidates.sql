-- The candidates of the accounts of all campaigns taken as one list, before any veto.
-- uses: ranked_accounts, all_weights
SELECT DISTINCT n.id_accs, id_props
FROM (FROM ranked_accounts SEMI JOIN campaign_targets USING (id_accs) WHERE rank <= 10) n
JOIN (FROM all_weights ANTI JOIN campaign_targets USING (id_accs)) w ON w.id_accs = neighbour_id
