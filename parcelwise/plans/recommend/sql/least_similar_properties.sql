-- uses: surviving_pairs
SELECT id_props, other_id,
       row_number() OVER (PARTITION BY id_props ORDER BY similarity, other_id)::INT AS rank, similarity
FROM surviving_pairs
WHERE similarity IS NOT NULL
QUALIFY rank <= 3
