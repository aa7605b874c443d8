-- uses: account_numbers
SELECT feature, min(value) AS min_value, max(value) AS max_value, count(value) AS value_count
FROM account_numbers
WHERE origin = 'exported'
GROUP BY feature
