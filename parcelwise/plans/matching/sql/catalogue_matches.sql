-- The three most similar properties of each property, within the whole catalogue.
-- uses: property_pairs
SELECT id_props, other_id AS similar_id,
       row_number() OVER (PARTITION BY id_props ORDER BY similarity DESC, other_id)::INT AS rank, similarity
FROM property_pairs
WHERE similarity IS NOT NULL
QUALIFY rank <= 3
