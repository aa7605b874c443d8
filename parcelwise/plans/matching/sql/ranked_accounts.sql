-- uses: account_similarity
SELECT id_accs, other_id AS neighbour_id,
       row_number() OVER (PARTITION BY id_accs ORDER BY similarity DESC, other_id)::INT AS rank, similarity
FROM account_similarity
