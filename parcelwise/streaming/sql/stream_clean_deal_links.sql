SELECT DISTINCT *, CASE
    WHEN id_deals IS NULL OR id_props IS NULL OR linked_at IS NULL THEN 'incomplete'
    WHEN id_deals NOT IN (SELECT id_deals FROM opportunities) THEN 'unknown_deal'
    WHEN received_at > linked_at + INTERVAL 720 HOUR THEN 'late'
    ELSE 'ok' END AS status
FROM deal_properties
