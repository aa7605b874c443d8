-- uses: winning_changes, apply_account_features
SELECT w.id_accs, change_id,
       (SELECT count(DISTINCT change_id) FROM account_changes c WHERE c.id_accs = w.id_accs) AS versions,
       encoded.* EXCLUDE (change_id, id_accs, unseen_type)
FROM winning_changes w JOIN apply_account_features encoded USING (change_id)
