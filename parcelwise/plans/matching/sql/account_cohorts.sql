-- uses: account_neighbour_graph
WITH RECURSIVE reached AS (
    SELECT id_accs, id_accs AS member FROM accounts
    UNION
    SELECT reached.id_accs, neighbour_id
    FROM reached JOIN account_neighbour_graph g ON g.id_accs = member AND mutual
)
SELECT id_accs, min(member) AS cohort_id, count(*) AS cohort_size FROM reached GROUP BY id_accs
