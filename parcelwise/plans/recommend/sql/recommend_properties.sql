-- uses: default_suggestions
SELECT id_accs, id_props AS id_prop FROM default_suggestions
