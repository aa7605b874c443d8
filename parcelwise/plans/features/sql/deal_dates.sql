-- uses: deal_date_parts
FROM (SELECT id_deals, date_column, parsed_date FROM deal_date_parts)
PIVOT (max(parsed_date) FOR date_column IN (closedate, date_closed, accounting_date))
