-- The 20-feature rows, one row per numeric feature.
-- uses: final_split
SELECT race_id, horse_id, feature, x
FROM final_split UNPIVOT INCLUDE NULLS (x FOR feature IN (
    age, distance_m, gate_number, carried_weight, horse_weight, weight_change, days_since_last,
    starts_last_180d, avg_finish_last3, top3_rate_last5, distance_top3_rate, surface_top3_rate,
    jockey_top3_rate, field_size, relative_horse_number))
