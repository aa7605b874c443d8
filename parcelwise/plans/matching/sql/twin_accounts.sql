SELECT id_accs, min(id_accs) OVER twins AS group_id, count(*) OVER twins AS group_size
FROM accounts
WINDOW twins AS (
    PARTITION BY investor_type, active_deals, activity_count, num_deals_as_client, num_deals_as_investor,
        number_of_related_deals, number_of_won_deals_as_client, number_of_properties, number_of_related_properties,
        is_buyer, is_seller, uses_debt, co_invests, is_domestic, is_listed, is_developer, is_lender, is_tax_exempt,
        is_operator
)
QUALIFY group_size > 1
