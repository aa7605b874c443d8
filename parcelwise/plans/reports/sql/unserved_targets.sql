-- uses: propagated_scores, nearest_accounts, interaction_weights, recommend_properties
SELECT DISTINCT id_accs,
       CASE WHEN id_accs NOT IN (SELECT id_accs FROM accounts) THEN 'unknown'
            WHEN id_accs NOT IN (SELECT id_accs FROM nearest_accounts) THEN 'no_neighbours'
            WHEN id_accs IN (
                SELECT n.id_accs FROM nearest_accounts n JOIN interaction_weights w ON w.id_accs = neighbour_id
            ) THEN 'vetoed'
            ELSE 'nothing_held' END AS reason,
       (SELECT count(*) FROM recommend_properties r WHERE r.id_accs = targets.id_accs) AS fallback_rows
FROM targets ANTI JOIN propagated_scores USING (id_accs)
WHERE id_accs IS NOT NULL
