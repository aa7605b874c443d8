-- uses: ranked_accounts, interaction_weights, surviving_catalogue, withheld_holdings
WITH counts(n) AS (SELECT unnest([1, 2, 5, 10, 20, 50])), pairs AS (
    SELECT DISTINCT n, r.id_accs, id_props
    FROM counts
    JOIN (FROM ranked_accounts SEMI JOIN targets USING (id_accs)) r ON rank <= n
    JOIN (FROM interaction_weights SEMI JOIN surviving_catalogue USING (id_props)) w ON w.id_accs = neighbour_id
), per_target AS (
    SELECT n, id_accs, count(*) AS offered, count(hit) AS held
    FROM pairs LEFT JOIN withheld_holdings USING (id_accs, id_props)
    GROUP BY n, id_accs
)
SELECT n, coalesce(sum(offered), 0)::BIGINT AS candidates, coalesce(sum(held), 0)::BIGINT AS hits,
       count(id_accs) AS served, count(*) FILTER (offered >= 6) AS full_lists
FROM counts LEFT JOIN per_target USING (n)
GROUP BY n
