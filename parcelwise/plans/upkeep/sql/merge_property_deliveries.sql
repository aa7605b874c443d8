-- uses: ingest_property_csv, finite_properties
WITH delivered AS (
    SELECT * EXCLUDE status FROM ingest_property_csv WHERE status = 'ok'
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id_props)
), merged AS (
    SELECT *, 'unchanged' AS state FROM finite_properties ANTI JOIN delivered USING (id_props)
    UNION ALL BY NAME
    SELECT *, if(id_props IN (SELECT id_props FROM properties), 'updated', 'inserted') AS state FROM delivered
)
SELECT *, 24 - list_count([UNPACK(COLUMNS(* EXCLUDE (state, record_no))::VARCHAR)]) < 10 AS kept FROM merged
