SELECT id_accs, id_props FROM account_properties SEMI JOIN accounts USING (id_accs) ANTI JOIN targets USING (id_accs)
