-- uses: account_similarity, known_targets
SELECT id_accs, count(similarity) AS compared,
       (SELECT count(*) - 1 FROM accounts) - count(similarity) AS undefined,
       count(*) FILTER (similarity < 0.53) AS dissimilar,
       min(similarity) AS min_similarity, avg(similarity) AS mean_similarity, max(similarity) AS max_similarity
FROM known_targets LEFT JOIN account_similarity USING (id_accs)
GROUP BY id_accs
