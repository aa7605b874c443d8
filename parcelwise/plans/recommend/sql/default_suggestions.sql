-- uses: ranked_candidates
SELECT id_accs, id_props, source FROM ranked_candidates WHERE by_id <= 6
