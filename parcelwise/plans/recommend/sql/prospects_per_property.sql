-- uses: neighbour_scores
SELECT id_props, id_accs,
       row_number() OVER (PARTITION BY id_props ORDER BY score DESC, holders DESC, id_accs)::INT AS rank,
       score, holders, count(*) OVER (PARTITION BY id_props) AS prospects
FROM neighbour_scores ANTI JOIN account_properties USING (id_accs, id_props)
QUALIFY rank <= 10
