-- The indicators that are 1 for each deal.
SELECT id_deals, source_column, value, source_column || '_' || value AS feature
FROM (SELECT id_deals, fiscalquarter::VARCHAR AS fiscalquarter, deal_type, platform, property_group FROM opportunities)
UNPIVOT (value FOR source_column IN (fiscalquarter, deal_type, platform, property_group))
