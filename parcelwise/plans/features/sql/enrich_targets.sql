-- uses: wide_account_versions
SELECT id_accs, row_id IS NOT NULL AS known, wide.* EXCLUDE (origin, row_id)
FROM targets LEFT JOIN wide_account_versions wide ON row_id = id_accs AND origin = 'exported'
