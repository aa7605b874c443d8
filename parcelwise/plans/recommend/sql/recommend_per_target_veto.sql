-- uses: campaign_candidates, all_weights, account_similarity, ranked_fallback
WITH allowed AS (
    FROM campaign_candidates
    EXCEPT
    SELECT c.id_accs, id_props
    FROM campaign_candidates c
    JOIN (FROM all_weights ANTI JOIN campaign_targets USING (id_accs)) w USING (id_props)
    JOIN account_similarity s ON s.id_accs = c.id_accs AND s.other_id = w.id_accs
    WHERE similarity < 0.53
)
SELECT id_accs, id_props AS id_prop, 'neighbour' AS source
FROM allowed
QUALIFY row_number() OVER (PARTITION BY id_accs ORDER BY id_props) <= 6
UNION ALL
SELECT id_accs, id_props, 'popular'
FROM (FROM accounts SEMI JOIN campaign_targets USING (id_accs) ANTI JOIN allowed USING (id_accs)), ranked_fallback
