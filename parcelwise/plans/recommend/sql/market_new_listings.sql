-- A feature without a row is 0, so each sum is over all of a side's rows, less those where the other side is null.
-- uses: listing_features, property_features, property_catalogue
WITH listed AS (
    FROM property_features SEMI JOIN property_catalogue USING (id_props)
), totals AS (
    SELECT id_props, sum(value) AS s, sum(value * value) AS ss FROM (FROM listed UNION ALL FROM listing_features)
    GROUP BY id_props
), sums AS (
    SELECT x.id_props, y.id_props AS similar_id, coalesce(sum(x.value * y.value), 0) AS sxy,
           (SELECT count(DISTINCT feature) FROM property_features) - count(*) + count(x.value * y.value) AS n,
           a.s - coalesce(sum(x.value) FILTER (y.value IS NULL), 0) AS sx,
           b.s - coalesce(sum(y.value) FILTER (x.value IS NULL), 0) AS sy,
           a.ss - coalesce(sum(x.value * x.value) FILTER (y.value IS NULL), 0) AS sxx,
           b.ss - coalesce(sum(y.value * y.value) FILTER (x.value IS NULL), 0) AS syy
    FROM listing_features x JOIN listed y USING (feature)
    JOIN totals a ON a.id_props = x.id_props JOIN totals b ON b.id_props = y.id_props
    GROUP BY x.id_props, y.id_props, a.s, b.s, a.ss, b.ss
), matches AS (
    SELECT id_props, similar_id,
           round((n * sxy - sx * sy) / nullif(sqrt(greatest((n * sxx - sx * sx) * (n * syy - sy * sy), 0)), 0), 9)
               AS similarity
    FROM sums WHERE similarity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_props ORDER BY similarity DESC, similar_id) <= 3
), prospects AS (
    SELECT m.id_props, id_accs, max(similarity) AS similarity, count(*) AS purchases
    FROM matches m JOIN account_properties h ON h.id_props = similar_id SEMI JOIN accounts USING (id_accs)
    GROUP BY ALL
)
SELECT id_props, id_accs,
       row_number() OVER (PARTITION BY id_props ORDER BY similarity DESC, purchases DESC, id_accs)::INT AS rank,
       similarity, purchases
FROM prospects QUALIFY rank <= 10
