-- Every candidate with its place in both orders, and the fallback of each target that has no candidate.
-- uses: propagated_scores, known_targets, ranked_fallback
SELECT id_accs, id_props, 'neighbour' AS source, score, holders,
       row_number() OVER (PARTITION BY id_accs ORDER BY id_props) AS by_id,
       row_number() OVER (PARTITION BY id_accs ORDER BY score DESC, holders DESC, id_props) AS by_score
FROM propagated_scores
UNION ALL
SELECT id_accs, id_props, 'popular', NULL, NULL, rank, rank
FROM (FROM known_targets ANTI JOIN propagated_scores USING (id_accs)), ranked_fallback
