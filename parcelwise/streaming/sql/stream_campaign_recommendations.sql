-- uses: recommend_all_accounts
SELECT DISTINCT campaign, id_accs, id_prop, rank, score
FROM campaign_targets JOIN recommend_all_accounts USING (id_accs)
WHERE campaign IS NOT NULL
