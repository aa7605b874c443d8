-- uses: ranked_accounts
SELECT a.*, b.rank <= 10 AS mutual
FROM ranked_accounts a JOIN ranked_accounts b ON a.id_accs = b.neighbour_id AND a.neighbour_id = b.id_accs
WHERE a.rank <= 10
