-- uses: screen_sparse_properties
SELECT id_props, count(*) AS freq, count(o.id_deals) AS matched_links
FROM screen_sparse_properties
JOIN deal_properties l USING (id_props)
LEFT JOIN opportunities o ON o.id_deals = l.id_deals
WHERE kept
GROUP BY id_props
HAVING matched_links > 0
