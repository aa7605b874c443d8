-- All scores are recomputed from those of the step before, once for each hop of the longest chain.
-- uses: neighbour_scores, neighbour_holdings, nearest_accounts, inheritance_chains
WITH RECURSIVE steps AS (
    SELECT *, (SELECT max(depth) FROM inheritance_chains) AS steps_left FROM neighbour_scores
    UNION ALL
    SELECT id_accs, id_props, count(*), round_even(avg(weight), 0)::BIGINT, previous.steps_left - 1
    FROM (
        SELECT id_accs, id_props, weight FROM neighbour_holdings
        UNION ALL
        SELECT n.id_accs, id_props, score
        FROM nearest_accounts n JOIN steps ON steps.id_accs = neighbour_id AND neighbour_id < n.id_accs
    ), (SELECT DISTINCT steps_left FROM steps WHERE steps_left > 0) previous
    GROUP BY ALL
)
SELECT id_accs, id_props, holders, score FROM steps WHERE steps_left = 0
