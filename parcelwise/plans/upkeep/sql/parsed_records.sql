-- Each delivered record that is not a header, with its status and, if that is ok, its fields `f` as text.
WITH records AS (
    SELECT 'opportunities' AS kind, record_no, csv_text,
           (SELECT list(column_type) FROM (DESCRIBE opportunities)) AS types
    FROM opportunity_csv WHERE NOT starts_with(csv_text, 'id_deals,')
    UNION ALL
    SELECT 'properties', record_no, csv_text, (SELECT list(column_type) FROM (DESCRIBE properties))
    FROM property_csv WHERE NOT starts_with(csv_text, 'id_props,')
), split AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw FROM records
), unquoted AS (
    SELECT *, [
        if(text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, text)
        FOR text IN [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) FOR field IN raw]
    ] AS texts
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN len(raw) <> len(types) OR array_to_string(raw, ',') <> csv_text THEN 'malformed'
        WHEN texts[1] IS NULL OR NOT list_bool_and([
            CASE WHEN text IS NULL OR types[i] = 'VARCHAR' THEN true
                WHEN types[i] = 'BOOLEAN' THEN lower(text) IN ('true', 'false')
                WHEN types[i] = 'DOUBLE' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(text AS DOUBLE)) IS TRUE
                ELSE regexp_full_match(text, '[+-]?\d+')
                    AND if(types[i] = 'BIGINT', try_cast(text AS BIGINT), try_cast(text AS INTEGER)) IS NOT NULL
            END FOR text, i IN texts
        ]) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM unquoted
)
SELECT kind, record_no, status, if(status = 'ok', texts, NULL) AS f FROM judged
