-- uses: account_features, property_features, opportunity_features, deal_features
WITH entries AS (
    SELECT 'account_features' AS job, id_accs AS id, feature, value FROM account_features
    UNION ALL SELECT 'property_features', id_props, feature, value FROM property_features
    UNION ALL SELECT 'opportunity_features', id_deals, feature, value FROM opportunity_features
    UNION ALL SELECT 'deal_features', id_props, feature, value FROM deal_features
), vocabulary AS (
    SELECT job, feature, coalesce(avg(value), 0) AS fill, (count(*) OVER (PARTITION BY job))::INT AS size,
           (row_number() OVER (PARTITION BY job ORDER BY feature) - 1)::INT AS number
    FROM entries GROUP BY job, feature
)
SELECT job, id, size, list(number ORDER BY number) AS indices,
       list(coalesce(value, fill) ORDER BY number) AS feature_values, (count(*) - count(value))::INT AS filled
FROM entries JOIN vocabulary USING (job, feature)
GROUP BY job, id, size
