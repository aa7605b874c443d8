-- uses: default_suggestions, withheld_holdings, property_catalogue
SELECT id_props AS id_prop,
       count(*) FILTER (source = 'neighbour') AS as_candidate, count(*) FILTER (source = 'popular') AS as_fallback,
       count(hit) AS already_held, freq, count(*) / (SELECT count(*) FROM default_suggestions) AS share
FROM default_suggestions JOIN property_catalogue USING (id_props) LEFT JOIN withheld_holdings USING (id_accs, id_props)
GROUP BY id_props, freq
