-- uses: encoded_account_versions
SELECT feature,
       avg(value) FILTER (origin = 'exported') AS mean_before,
       avg(value) FILTER (origin = 'merged') AS mean_after,
       count(*) FILTER (origin = 'exported' AND value IS NULL) AS nulls_before,
       count(*) FILTER (origin = 'merged' AND value IS NULL) AS nulls_after,
       count(*) FILTER (origin = 'merged' AND round(value, 9) NOT BETWEEN 0 AND 1) AS out_of_range
FROM encoded_account_versions
GROUP BY feature
HAVING bool_or(origin = 'exported')
