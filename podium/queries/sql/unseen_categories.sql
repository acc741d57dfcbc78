-- The test period's categories that no training row has.
-- uses: final_split, final_categories
SELECT feature, x AS category, count(*) AS test_rows, count(DISTINCT race_id) AS test_races,
       min(race_date) AS first_date,
       count(*) / (SELECT count(*) FROM final_split WHERE NOT trains) AS test_rate
FROM final_categories
WHERE x IS NOT NULL
GROUP BY feature, x
HAVING NOT bool_or(trains)
