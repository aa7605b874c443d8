WITH codes AS (
    SELECT id_props,
           try_cast(regexp_extract(substr(market, 8), '^ *([+-]?\d{1,9}) *$', 1) AS INT) AS market,
           try_cast(regexp_extract(substr(county, 8), '^ *([+-]?\d{1,9}) *$', 1) AS INT) AS county,
           try_cast(regexp_extract(substr(city, 6), '^ *([+-]?\d{1,9}) *$', 1) AS INT) AS city,
           list_count([p.market, p.county, p.city]) AS texts
    FROM properties p
)
SELECT id_props, market, county, city, (texts - list_count([market, county, city]))::INT AS malformed FROM codes
