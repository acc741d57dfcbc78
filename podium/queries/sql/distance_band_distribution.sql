-- The runners in each of the ten distance bands.
WITH bands(distance_band, low, high) AS (
    SELECT 'under_1000', '-infinity'::DOUBLE, 1000::DOUBLE
    UNION ALL SELECT cut || '_' || (cut + 199), cut, cut + 200 FROM range(1000, 2600, 200) cuts(cut)
    UNION ALL SELECT '2600_and_over', 2600, 'infinity'::DOUBLE
)
SELECT distance_band, count(distance_m) AS row_count,
       count(distance_m) / nullif((SELECT count(distance_m) FROM runner_features), 0) AS rate
FROM bands LEFT JOIN runner_features ON distance_m >= low AND distance_m < high
GROUP BY distance_band
