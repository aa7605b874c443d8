-- uses: dense_deal_profile
FROM (
    SELECT id_props, feature,
           (value - min(value) OVER w) / coalesce(nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS value
    FROM dense_deal_profile
    WINDOW w AS (PARTITION BY feature)
)
WHERE value > 0 OR feature IN ('id_deals', 'best_initial_bid', 'deal_update_flag')
