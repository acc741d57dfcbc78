-- The 20-feature rows, one row per categorical feature.
-- uses: final_split
SELECT race_id, horse_id, race_date, trains, feature, x
FROM final_split UNPIVOT INCLUDE NULLS (x FOR feature IN (
    sex, surface, track_condition, racecourse, race_class_name))
