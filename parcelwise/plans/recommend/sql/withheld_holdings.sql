-- uses: all_weights
SELECT id_accs, id_props, true AS hit FROM all_weights SEMI JOIN targets USING (id_accs)
