-- A correlation is the cosine of the centred vectors.
-- uses: deal_features, property_catalogue
WITH dense AS (
    SELECT id_props, list(coalesce(value, 0) ORDER BY feature) AS v
    FROM property_catalogue
    CROSS JOIN (SELECT DISTINCT feature FROM deal_features)
    LEFT JOIN deal_features USING (id_props, feature)
    GROUP BY id_props
), centred AS MATERIALIZED (
    SELECT id_props, [e - list_avg(v) FOR e IN v] AS v FROM dense WHERE list_min(dense.v) < list_max(dense.v)
), pairs AS (
    SELECT a.id_props, b.id_props AS similar_id, round(list_cosine_similarity(a.v, b.v), 9) AS similarity
    FROM centred a JOIN centred b ON a.id_props <> b.id_props
)
SELECT id_props, similar_id,
       row_number() OVER (PARTITION BY id_props ORDER BY similarity DESC, similar_id)::INT AS rank, similarity
FROM pairs
QUALIFY rank <= 3
