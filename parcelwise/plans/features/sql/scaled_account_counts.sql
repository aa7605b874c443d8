SELECT id_accs,
       (COLUMNS('^(activ|num).*')::DOUBLE - min(COLUMNS('^(activ|num).*')) OVER ())
           / greatest(max(COLUMNS('^(activ|num).*')::DOUBLE) OVER () - min(COLUMNS('^(activ|num).*')) OVER (), 1)
FROM accounts
