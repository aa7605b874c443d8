-- uses: account_similarity, known_targets
SELECT DISTINCT id_accs, id_accs IN (FROM known_targets) AS is_target
FROM account_similarity
WHERE similarity < 0.53 AND other_id IN (FROM known_targets)
