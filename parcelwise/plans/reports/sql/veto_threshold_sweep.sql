-- uses: account_similarity, interaction_weights, property_catalogue, nearest_accounts
WITH thresholds(pct) AS (SELECT unnest([0, 10, 20, 30, 40, 50, 53, 60, 70, 80, 90])), unlike AS (
    SELECT DISTINCT pct, other_id AS id_accs
    FROM thresholds JOIN (FROM account_similarity SEMI JOIN targets USING (id_accs)) ON similarity < pct / 100
), left_over AS (
    SELECT pct, id_props FROM thresholds, property_catalogue
    EXCEPT
    SELECT pct, id_props FROM unlike JOIN interaction_weights USING (id_accs)
), pairs AS (
    SELECT DISTINCT pct, n.id_accs, id_props
    FROM nearest_accounts n JOIN interaction_weights w ON w.id_accs = neighbour_id JOIN left_over USING (id_props)
)
SELECT t.pct AS threshold_pct,
       (SELECT count(*) FROM unlike WHERE pct = t.pct) AS dissimilar,
       (SELECT count(*) FROM property_catalogue) - (SELECT count(*) FROM left_over WHERE pct = t.pct) AS vetoed,
       (SELECT count(*) FROM left_over WHERE pct = t.pct) AS surviving,
       (SELECT count(*) FROM pairs WHERE pct = t.pct) AS candidates,
       (SELECT count(DISTINCT id_accs) FROM pairs WHERE pct = t.pct) AS served
FROM thresholds t
