-- The ten numbers of each account version before scaling.
-- uses: account_versions
FROM (
    SELECT origin, row_id,
           if(active_deals > -1, ln(1 + active_deals::DOUBLE), NULL) AS active_deals,
           if(activity_count >= 0, pow(activity_count, 1 / 3), NULL) AS activity_count,
           if(num_deals_as_client >= 0, pow(num_deals_as_client, 2 / 3), NULL) AS num_deals_as_client,
           if(num_deals_as_investor >= 0, pow(num_deals_as_investor, 1 / 3), NULL) AS num_deals_as_investor,
           if(number_of_related_deals > -1, ln(1 + number_of_related_deals::DOUBLE), NULL) AS number_of_related_deals,
           if(number_of_won_deals_as_client >= 0, pow(number_of_won_deals_as_client, 2 / 3), NULL)
               AS number_of_won_deals_as_client,
           if(number_of_properties > -1, ln(1 + number_of_properties::DOUBLE), NULL) AS number_of_properties,
           if(number_of_related_properties > -1, ln(1 + number_of_related_properties::DOUBLE), NULL)
               AS number_of_related_properties,
           (v.activity_count::HUGEINT - v.active_deals)::DOUBLE AS non_actives,
           (v.num_deals_as_client::HUGEINT - v.number_of_won_deals_as_client)::DOUBLE
               AS number_of_failed_deals_as_client
    FROM account_versions v
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (origin, row_id))))
