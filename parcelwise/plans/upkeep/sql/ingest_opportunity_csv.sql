-- uses: parsed_records
SELECT record_no, status, f[1]::BIGINT AS id_deals, f[2] AS closedate, f[3] AS date_closed, f[4] AS accounting_date,
       f[5] AS fiscal, f[6]::INT AS fiscalyear, f[7]::INT AS fiscalquarter, f[8] AS deal_type, f[9] AS platform,
       f[10] AS property_group, f[11] AS property_type, f[12]::DOUBLE AS best_initial_bid,
       f[13]::DOUBLE AS debt_yield, f[14]::BOOLEAN AS deal_update_flag, f[15]::BIGINT AS id_deals_1
FROM parsed_records
WHERE kind = 'opportunities'
