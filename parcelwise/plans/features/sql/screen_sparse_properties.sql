-- uses: finite_properties
WITH cells AS (
    FROM (SELECT id_props AS id, COLUMNS(*)::VARCHAR FROM finite_properties)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE id)))
), positions AS (
    SELECT column_name AS name, row_number() OVER () AS position FROM (DESCRIBE properties)
)
SELECT id AS id_props,
       (count(*) - count(value))::INT AS missing_count,
       coalesce(string_agg(name, ',' ORDER BY position) FILTER (value IS NULL), '') AS missing_columns,
       count(*) - count(value) < 10 AS kept
FROM cells JOIN positions USING (name)
GROUP BY id
