-- uses: ranked_accounts
FROM ranked_accounts SEMI JOIN targets USING (id_accs) WHERE rank <= 10
