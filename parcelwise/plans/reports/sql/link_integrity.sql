WITH uses AS (
    SELECT reference, id, count(*) AS n
    FROM (
        SELECT 'account_properties.id_accs' AS reference, id_accs AS id FROM account_properties
        UNION ALL SELECT 'targets.id_accs', id_accs FROM targets
        UNION ALL SELECT 'account_properties.id_props', id_props FROM account_properties
        UNION ALL SELECT 'deal_properties.id_props', id_props FROM deal_properties
        UNION ALL SELECT 'deal_properties.id_deals', id_deals FROM deal_properties
    )
    GROUP BY ALL
), parents AS (
    SELECT unnest(['account_properties.id_accs', 'targets.id_accs']) AS reference, id_accs AS id FROM accounts
    UNION ALL SELECT unnest(['account_properties.id_props', 'deal_properties.id_props']), id_props FROM properties
    UNION ALL SELECT 'deal_properties.id_deals', id_deals FROM opportunities
)
SELECT reference,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (uses.id IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (uses.id IS NOT NULL AND parents.id IS NULL), 0)::BIGINT AS orphan_rows,
       count(uses.id) FILTER (parents.id IS NULL) AS orphan_keys,
       count(parents.id) FILTER (uses.id IS NULL) AS unused_keys,
       coalesce(max(n) FILTER (uses.id IS NOT NULL), 0) AS top_key_rows
FROM uses
FULL JOIN parents USING (reference, id)
RIGHT JOIN unnest([
    'account_properties.id_accs', 'targets.id_accs', 'account_properties.id_props', 'deal_properties.id_props',
    'deal_properties.id_deals'
]) checked(reference) USING (reference)
GROUP BY reference
