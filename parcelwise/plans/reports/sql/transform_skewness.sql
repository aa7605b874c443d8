-- uses: account_numbers, filled_measures, transformed_measures, scaled_feature_names
WITH counts AS (
    SELECT feature, value::DOUBLE AS value
    FROM accounts UNPIVOT INCLUDE NULLS (value FOR feature IN (
        active_deals, activity_count, num_deals_as_client, num_deals_as_investor, number_of_related_deals,
        number_of_won_deals_as_client, number_of_properties, number_of_related_properties
    ))
), deviations AS (
    SELECT *, value - avg(value) OVER (PARTITION BY feature, stage) AS deviation
    FROM (
        SELECT 'before' AS stage, feature, value FROM counts
        UNION ALL SELECT 'before', measure, filled FROM filled_measures
        UNION ALL SELECT 'after', feature, value FROM transformed_measures
        UNION ALL SELECT 'after', feature, value FROM account_numbers SEMI JOIN counts USING (feature)
        WHERE origin = 'exported'
        UNION ALL SELECT unnest(['before', 'after']), feature, NULL FROM scaled_feature_names WHERE transformed
    )
)
SELECT feature, stage, count(value) AS value_count, avg(value) AS mean,
       if(min(value) = max(value), 0, sqrt(avg(deviation ** 2))) AS stddev,
       if(min(value) = max(value), NULL, avg(deviation ** 3) / avg(deviation ** 2) ** 1.5) AS skewness
FROM deviations
GROUP BY feature, stage
