-- uses: winning_changes
SELECT id_accs, 'unchanged' AS state, NULL::BIGINT AS change_id, * EXCLUDE id_accs
FROM accounts ANTI JOIN winning_changes USING (id_accs)
UNION ALL BY NAME
SELECT if(id_accs IN (SELECT id_accs FROM accounts), 'updated', 'inserted') AS state, * EXCLUDE (changed_at, deleted)
FROM winning_changes
WHERE NOT deleted
