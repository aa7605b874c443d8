-- uses: ranked_candidates
SELECT id_accs, id_props AS id_prop, by_score::INT AS rank, score, holders FROM ranked_candidates WHERE by_score <= 6
