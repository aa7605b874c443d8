-- uses: deal_date_parts, deal_indicators
FROM (
    SELECT id_deals, day_scaled AS closedate_day, month_scaled AS closedate_month,
           (year - min(year) OVER ()) / greatest(max(year) OVER () - min(year) OVER (), 1) AS closedate_year,
           if(isfinite(best_initial_bid), best_initial_bid, 0) AS best_initial_bid,
           deal_update_flag::INT::DOUBLE AS deal_update_flag
    FROM opportunities JOIN deal_date_parts USING (id_deals)
    WHERE date_column = 'closedate'
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE id_deals)))
UNION ALL
SELECT id_deals, feature, 1 FROM deal_indicators
