-- uses: withheld_holdings, catalogue_matches
WITH candidates AS (
    SELECT id_accs, similar_id AS id_props, max(similarity) AS similarity, count(*) AS seeds
    FROM withheld_holdings JOIN catalogue_matches USING (id_props)
    GROUP BY id_accs, similar_id
)
SELECT id_accs, id_props AS id_prop,
       row_number() OVER (PARTITION BY id_accs ORDER BY similarity DESC, id_props)::INT AS rank, similarity, seeds
FROM candidates ANTI JOIN withheld_holdings USING (id_accs, id_props)
QUALIFY rank <= 6
