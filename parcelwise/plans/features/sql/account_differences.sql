-- uses: account_numbers
FROM (SELECT row_id AS id_accs, feature, value FROM account_numbers WHERE origin = 'exported')
PIVOT (max(value) FOR feature IN (non_actives, number_of_failed_deals_as_client))
