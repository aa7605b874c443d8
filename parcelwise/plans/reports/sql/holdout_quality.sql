-- uses: ranked_candidates, known_targets, ranked_fallback, withheld_holdings
WITH offered AS (
    SELECT 'default' AS method, id_accs, id_props FROM ranked_candidates WHERE by_id <= 6
    UNION ALL SELECT 'by_score', id_accs, id_props FROM ranked_candidates WHERE by_score <= 6
    UNION ALL SELECT 'popular', id_accs, id_props FROM known_targets, ranked_fallback
), counted AS (
    SELECT method, count(id_accs) AS suggestions, count(hit) AS hits,
           (SELECT count(*) FROM withheld_holdings) AS relevant, count(DISTINCT id_accs) FILTER (hit) AS targets_hit
    FROM unnest(['default', 'by_score', 'popular']) methods(method)
    LEFT JOIN offered USING (method)
    LEFT JOIN withheld_holdings USING (id_accs, id_props)
    GROUP BY method
)
SELECT *, hits / nullif(suggestions, 0) AS "precision", hits / nullif(relevant, 0) AS recall,
       2 * hits / nullif(suggestions + relevant, 0) AS f1
FROM counted
