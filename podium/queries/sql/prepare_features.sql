-- The 20 final features of all rows, filled, standardised and indexed.
-- uses: final_split, final_numbers, final_categories, fit_preparation
WITH numbers AS (
    SELECT race_id, horse_id, feature, (coalesce(x, fill_number) - mean_value) / scale_value AS z
    FROM final_numbers JOIN fit_preparation USING (feature)
), known AS (
    SELECT feature, x, (row_number() OVER (PARTITION BY feature ORDER BY x) - 1)::INTEGER AS place
    FROM final_categories WHERE trains AND x IS NOT NULL GROUP BY feature, x
), indexes AS (
    SELECT race_id, horse_id, cell.feature || '_index' AS feature, place
    FROM final_categories cell
    JOIN fit_preparation USING (feature)
    LEFT JOIN known ON known.feature = cell.feature AND known.x = coalesce(cell.x, fill_category)
)
SELECT *
FROM (SELECT race_id, horse_id, if(trains, 'train', 'test') AS split, target FROM final_split)
JOIN (FROM numbers PIVOT (max(z) FOR feature IN (
    age, distance_m, gate_number, carried_weight, horse_weight, weight_change, days_since_last,
    starts_last_180d, avg_finish_last3, top3_rate_last5, distance_top3_rate, surface_top3_rate,
    jockey_top3_rate, field_size, relative_horse_number))) USING (race_id, horse_id)
JOIN (FROM indexes PIVOT (max(place) FOR feature IN (
    sex_index, surface_index, track_condition_index, racecourse_index,
    race_class_name_index))) USING (race_id, horse_id)
