FROM account_changes QUALIFY row_number() OVER (PARTITION BY id_accs ORDER BY changed_at DESC, change_id DESC) = 1
