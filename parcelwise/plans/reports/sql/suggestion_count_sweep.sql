-- uses: ranked_candidates, withheld_holdings
WITH counted AS (
    SELECT ordering, k::INT AS k, count(id_accs) AS suggestions, count(hit) AS hits,
           coalesce(2 * count(hit) / nullif(count(id_accs) + (SELECT count(*) FROM withheld_holdings), 0), 0) AS f1
    FROM unnest(['catalogue', 'score']) orderings(ordering)
    CROSS JOIN range(1, 21) lengths(k)
    LEFT JOIN ranked_candidates ON source = 'popular' OR if(ordering = 'score', by_score, by_id) <= k
    LEFT JOIN withheld_holdings USING (id_accs, id_props)
    GROUP BY ordering, k
)
SELECT *, row_number() OVER (PARTITION BY ordering ORDER BY f1 DESC, k) = 1 AS is_best FROM counted
