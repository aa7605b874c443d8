-- uses: ranked_accounts, all_weights, ranked_fallback
WITH candidates AS (
    FROM (
        SELECT n.id_accs, id_props, round_even(avg(weight), 0)::BIGINT AS score, count(*) AS holders
        FROM ranked_accounts n JOIN all_weights w ON w.id_accs = neighbour_id
        WHERE rank <= 10
        GROUP BY ALL
    ) ANTI JOIN all_weights USING (id_accs, id_props)
), fallback AS (
    SELECT id_accs, id_props, rank AS place
    FROM (FROM accounts ANTI JOIN candidates USING (id_accs)), ranked_fallback
)
SELECT id_accs, id_props AS id_prop,
       row_number() OVER (PARTITION BY id_accs ORDER BY score DESC, holders DESC, id_props)::INT AS rank, score, holders
FROM candidates
QUALIFY rank <= 6
UNION ALL
SELECT id_accs, id_props, row_number() OVER (PARTITION BY id_accs ORDER BY place)::INT, NULL, NULL
FROM fallback ANTI JOIN all_weights USING (id_accs, id_props)
