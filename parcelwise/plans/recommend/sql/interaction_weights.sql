-- uses: all_weights
FROM all_weights ANTI JOIN targets USING (id_accs)
