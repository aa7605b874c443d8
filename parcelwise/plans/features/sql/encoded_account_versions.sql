-- One row per account version and feature, under the bounds and types of the exported accounts.
-- uses: account_versions, account_numbers, account_bounds
SELECT origin, row_id, feature, (value - min_value) / coalesce(nullif(max_value - min_value, 0), 1) AS value
FROM account_numbers LEFT JOIN account_bounds USING (feature)
UNION ALL
SELECT origin, row_id, feature, flag::INT
FROM account_versions UNPIVOT INCLUDE NULLS (flag FOR feature IN (
    is_buyer, is_seller, uses_debt, co_invests, is_domestic, is_listed, is_developer, is_lender, is_tax_exempt,
    is_operator
))
UNION ALL
SELECT origin, row_id, 'investor_type_' || known.name, (investor_type IS NOT DISTINCT FROM known.name)::INT
FROM account_versions, (SELECT DISTINCT investor_type AS name FROM accounts WHERE investor_type IS NOT NULL) known
