WITH texts AS (
    SELECT id_deals, date_column, trim(raw, ' ') AS text, regexp_extract_all(text, '[0-9]+') AS n
    FROM opportunities UNPIVOT INCLUDE NULLS (raw FOR date_column IN (closedate, date_closed, accounting_date))
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN n[1:3]
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN [n[3], n[1], n[2]] END AS parts,
           if(parts[1] <> '0000', try_cast(array_to_string(parts, '-') AS DATE), NULL) AS parsed_date
    FROM texts
)
SELECT id_deals, date_column,
       CASE WHEN text IS NULL THEN 'missing' WHEN parsed_date IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       parsed_date,
       day(parsed_date)::INT AS day, month(parsed_date)::INT AS month, year(parsed_date)::INT AS year,
       (day(parsed_date) - 1) / (day(last_day(parsed_date)) - 1) AS day_scaled,
       (month(parsed_date) - 1) / 11 AS month_scaled
FROM parsed
