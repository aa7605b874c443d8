-- uses: default_suggestions, similar_properties
SELECT id_accs, id_prop, arg_min(source, added) AS source
FROM (
    SELECT id_accs, id_props AS id_prop, source, 0 AS added FROM default_suggestions
    UNION ALL
    SELECT id_accs, similar_id, 'similar', 1
    FROM default_suggestions JOIN similar_properties USING (id_props)
    WHERE source = 'neighbour' AND rank <= 2
)
GROUP BY id_accs, id_prop
