-- One row per account version, with the name of the type indicator that is 1.
-- uses: encoded_account_versions
SELECT origin, row_id, indicator,
       f['active_deals'] AS active_deals,
       f['activity_count'] AS activity_count,
       f['num_deals_as_client'] AS num_deals_as_client,
       f['num_deals_as_investor'] AS num_deals_as_investor,
       f['number_of_related_deals'] AS number_of_related_deals,
       f['number_of_won_deals_as_client'] AS number_of_won_deals_as_client,
       f['number_of_properties'] AS number_of_properties,
       f['number_of_related_properties'] AS number_of_related_properties,
       f['non_actives'] AS non_actives,
       f['number_of_failed_deals_as_client'] AS number_of_failed_deals_as_client,
       f['is_buyer']::INT AS is_buyer,
       f['is_seller']::INT AS is_seller,
       f['uses_debt']::INT AS uses_debt,
       f['co_invests']::INT AS co_invests,
       f['is_domestic']::INT AS is_domestic,
       f['is_listed']::INT AS is_listed,
       f['is_developer']::INT AS is_developer,
       f['is_lender']::INT AS is_lender,
       f['is_tax_exempt']::INT AS is_tax_exempt,
       f['is_operator']::INT AS is_operator
FROM (
    SELECT origin, row_id, map_from_entries(list((feature, value))) AS f,
           max(feature) FILTER (starts_with(feature, 'investor_type_') AND value = 1) AS indicator
    FROM encoded_account_versions
    GROUP BY origin, row_id
)
