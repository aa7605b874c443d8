-- uses: filled_measures
SELECT property_type_1, measure,
       count(given) AS given,
       count(after_fine) FILTER (given IS NULL) AS filled_fine,
       count(after_coarse) FILTER (after_fine IS NULL) AS filled_coarse,
       count(filled) FILTER (after_coarse IS NULL) AS filled_other,
       count(*) FILTER (filled IS NULL) AS still_null,
       avg(given) AS mean_before, avg(filled) AS mean_after
FROM filled_measures
GROUP BY property_type_1, measure
