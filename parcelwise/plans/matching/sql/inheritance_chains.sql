-- uses: nearest_accounts, known_targets
WITH RECURSIVE chains AS (
    SELECT id_accs, id_accs AS ancestor, 0::BIGINT AS hops FROM known_targets
    UNION
    SELECT chains.id_accs, neighbour_id, hops + 1
    FROM chains JOIN nearest_accounts n ON n.id_accs = ancestor AND neighbour_id < ancestor
    WHERE neighbour_id IN (FROM known_targets)
)
SELECT id_accs, count(*) FILTER (hops = 1) AS direct, count(DISTINCT ancestor) - 1 AS ancestors, max(hops) AS depth
FROM chains
GROUP BY id_accs
