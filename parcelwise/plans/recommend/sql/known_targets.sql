SELECT id_accs FROM accounts SEMI JOIN targets USING (id_accs)
