-- uses: deal_indicators
FROM (
    SELECT id_props, count(*)::DOUBLE AS id_deals,
           avg(if(isfinite(best_initial_bid), best_initial_bid, 0)) AS best_initial_bid,
           (count(*) FILTER (deal_update_flag))::DOUBLE AS deal_update_flag
    FROM deal_properties JOIN opportunities USING (id_deals)
    WHERE id_props IS NOT NULL
    GROUP BY id_props
) UNPIVOT (value FOR feature IN (id_deals, best_initial_bid, deal_update_flag))
UNION ALL
SELECT id_props, feature, count(*)
FROM deal_properties JOIN deal_indicators USING (id_deals)
WHERE id_props IS NOT NULL
GROUP BY ALL
