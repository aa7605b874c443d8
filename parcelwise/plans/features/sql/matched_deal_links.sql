SELECT id_deals, id_props, if(isfinite(best_initial_bid), best_initial_bid, 0) AS best_initial_bid,
       deal_update_flag::INT AS deal_update_flag
FROM deal_properties JOIN opportunities USING (id_deals)
WHERE id_props IS NOT NULL
