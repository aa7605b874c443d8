-- Similarity (null if undefined) and distance of every two different catalogue properties.
-- An indicator is 0 or 1, so the indicators enter each sum only as a count.
-- uses: property_numbers, property_indicators, property_catalogue
WITH numbers AS (
    SELECT id_props, list(value ORDER BY feature) AS v FROM property_numbers GROUP BY id_props
), vectors AS (
    SELECT id_props, any_value(v) AS v, list(feature) AS ones
    FROM numbers JOIN property_indicators USING (id_props) SEMI JOIN property_catalogue USING (id_props)
    GROUP BY id_props
), shared AS (
    SELECT a.id_props, b.id_props AS other_id, len(a.ones) AS x_ones, len(b.ones) AS y_ones,
           len(list_intersect(a.ones, b.ones)) AS both_ones,
           [if(b.v[i] IS NULL, NULL, a.v[i]) FOR i IN range(1, 9)] AS x,
           [if(a.v[i] IS NULL, NULL, b.v[i]) FOR i IN range(1, 9)] AS y
    FROM vectors a JOIN vectors b ON a.id_props <> b.id_props
), sums AS (
    SELECT id_props, other_id,
           list_count(x) + (SELECT count(DISTINCT feature) FROM property_indicators) AS n,
           list_sum(x || [x_ones]) AS sx,
           list_sum(y || [y_ones]) AS sy,
           list_sum([e * e FOR e IN x] || [x_ones]) AS sxx,
           list_sum([e * e FOR e IN y] || [y_ones]) AS syy,
           list_sum([x[i] * y[i] FOR i IN range(1, 9)] || [both_ones]) AS sxy,
           list_sum([(x[i] - y[i]) ** 2 FOR i IN range(1, 9)] || [x_ones + y_ones - 2 * both_ones]) AS apart
    FROM shared
)
SELECT id_props, other_id,
       round((n * sxy - sx * sy) / nullif(sqrt(greatest((n * sxx - sx * sx) * (n * syy - sy * sy), 0)), 0), 9)
           AS similarity,
       round(sqrt(apart), 9) AS distance
FROM sums
