-- uses: upsert_accounts, encoded_account_versions, account_features, all_weights, ranked_fallback
WITH newcomers AS (
    SELECT id_accs FROM upsert_accounts WHERE state = 'inserted'
), neighbours AS (
    SELECT a.row_id AS id_accs, b.id_accs AS neighbour_id
    FROM encoded_account_versions a JOIN account_features b USING (feature)
    WHERE origin = 'merged' AND a.row_id IN (FROM newcomers) AND a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY a.row_id, b.id_accs
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY round(corr(a.value, b.value), 9) DESC, b.id_accs) <= 10
), candidates AS (
    SELECT DISTINCT n.id_accs, id_props FROM neighbours n JOIN all_weights w ON w.id_accs = neighbour_id
)
SELECT id_accs, id_props AS id_prop, 'neighbour' AS source
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id_accs ORDER BY id_props) <= 6
UNION ALL
SELECT id_accs, id_props, 'popular' FROM (FROM newcomers ANTI JOIN candidates USING (id_accs)), ranked_fallback
