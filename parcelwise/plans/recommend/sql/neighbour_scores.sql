-- uses: neighbour_holdings
SELECT id_accs, id_props, count(*) AS holders, round_even(avg(weight), 0)::BIGINT AS score
FROM neighbour_holdings
GROUP BY id_accs, id_props
