-- uses: deal_indicators, property_indicators
SELECT source_column, value, source_column || '_' || value AS feature,
       row_number() OVER (
           PARTITION BY source_column
           ORDER BY if(source_column IN ('fiscalquarter', 'county', 'city', 'market'), value::BIGINT, 0), value
       )::INT AS ordinal,
       count(*) AS row_count
FROM (
    SELECT 'investor_type' AS source_column, investor_type AS value FROM accounts WHERE investor_type IS NOT NULL
    UNION ALL SELECT source_column, value FROM deal_indicators
    UNION ALL SELECT source_column, value FROM property_indicators
)
GROUP BY source_column, value
