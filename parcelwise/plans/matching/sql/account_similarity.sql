-- Every defined similarity between two different accounts.
-- uses: account_features
SELECT a.id_accs, b.id_accs AS other_id, round(corr(a.value, b.value), 9) AS similarity
FROM account_features a JOIN account_features b ON a.feature = b.feature AND a.id_accs <> b.id_accs
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY ALL
HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
