-- Each property keeps taking the lowest label among the properties that it shares a deal with.
WITH RECURSIVE links AS (
    SELECT DISTINCT id_deals, id_props
    FROM deal_properties SEMI JOIN opportunities USING (id_deals)
    WHERE id_props IS NOT NULL
), labels AS (
    SELECT DISTINCT id_props, id_props AS label FROM links
    UNION
    SELECT id_props, min(label)
    FROM links JOIN (SELECT id_deals, min(label) AS label FROM labels JOIN links USING (id_props) GROUP BY id_deals)
        USING (id_deals)
    GROUP BY id_props
), members AS (
    SELECT id_props, min(label) AS portfolio_id FROM labels GROUP BY id_props
), portfolios AS (
    SELECT portfolio_id, count(DISTINCT id_props) AS properties, count(DISTINCT id_deals) AS deals
    FROM members JOIN links USING (id_props)
    GROUP BY portfolio_id
)
FROM members JOIN portfolios USING (portfolio_id)
