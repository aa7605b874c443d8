-- uses: ranked_candidates
SELECT id_accs, count(*) FILTER (by_id <= 6) AS suggestions, count(score) AS candidates
FROM ranked_candidates
GROUP BY id_accs
