-- uses: campaign_candidates, ranked_fallback
SELECT id_accs, id_props AS id_prop, 'neighbour' AS source
FROM campaign_candidates
QUALIFY row_number() OVER (PARTITION BY id_accs ORDER BY id_props) <= 6
UNION ALL
SELECT id_accs, id_props, 'popular'
FROM (FROM accounts SEMI JOIN campaign_targets USING (id_accs) ANTI JOIN campaign_candidates USING (id_accs)),
     ranked_fallback
