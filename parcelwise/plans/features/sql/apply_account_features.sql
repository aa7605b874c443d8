-- uses: account_versions, wide_account_versions
SELECT change_id, id_accs, investor_type IS NOT NULL AND indicator IS NULL AS unseen_type,
       wide.* EXCLUDE (origin, row_id)
FROM account_versions JOIN wide_account_versions wide USING (origin, row_id)
WHERE origin = 'changed'
