-- uses: encoded_account_versions
SELECT row_id AS id_accs, feature, value FROM encoded_account_versions WHERE origin = 'exported'
