SELECT id_accs, COLUMNS('^(is_.*|uses_debt|co_invests)$')::INT FROM accounts
