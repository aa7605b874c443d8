-- uses: ranked_accounts, all_weights, ranked_fallback
WITH RECURSIVE listed AS (
    SELECT DISTINCT campaign, id_accs
    FROM campaign_targets SEMI JOIN accounts USING (id_accs)
    WHERE campaign IS NOT NULL
), neighbours AS (
    FROM listed JOIN ranked_accounts USING (id_accs) WHERE rank <= 10
), held AS (
    SELECT campaign, id_accs AS neighbour_id, id_props
    FROM (FROM all_weights, (SELECT DISTINCT campaign FROM listed)) ANTI JOIN listed USING (campaign, id_accs)
), vetoed AS (
    FROM held
    SEMI JOIN (FROM listed JOIN ranked_accounts USING (id_accs) WHERE similarity < 0.53) USING (campaign, neighbour_id)
), candidates AS (
    SELECT campaign, id_accs, id_props
    FROM neighbours JOIN (FROM held ANTI JOIN vetoed USING (campaign, id_props)) USING (campaign, neighbour_id)
    UNION
    SELECT n.campaign, n.id_accs, id_props
    FROM neighbours n
    JOIN candidates c ON c.campaign = n.campaign AND c.id_accs = neighbour_id AND neighbour_id < n.id_accs
)
SELECT campaign, id_accs, id_props AS id_prop, 'neighbour' AS source
FROM candidates
QUALIFY row_number() OVER (PARTITION BY campaign, id_accs ORDER BY id_props) <= 6
UNION ALL
SELECT campaign, id_accs, id_props, 'popular'
FROM (FROM listed ANTI JOIN candidates USING (campaign, id_accs)), ranked_fallback
