-- uses: surviving_pairs
SELECT id_props, other_id AS similar_id,
       row_number() OVER (PARTITION BY id_props ORDER BY distance, other_id)::INT AS rank, distance
FROM surviving_pairs
QUALIFY rank <= 3
