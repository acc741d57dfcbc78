-- What the training rows teach: fold 0 for the final features, 1 to 5 for the base features.
-- uses: final_split, fold_members
WITH training AS (
    SELECT 0 AS fold, * FROM final_split WHERE trains
    UNION ALL BY NAME
    SELECT fold, runner_features.*
    FROM fold_members JOIN runner_features USING (race_id, horse_id)
    WHERE scope = 'training_period' AND trains
), numbers AS (
    SELECT fold, feature, x, median(x) OVER (PARTITION BY fold, feature) AS fill
    FROM training UNPIVOT INCLUDE NULLS (x FOR feature IN (
        age, distance_m, gate_number, carried_weight, horse_weight, weight_change, days_since_last,
        starts_last_180d, avg_finish_last3, top3_rate_last5, distance_top3_rate, surface_top3_rate,
        jockey_top3_rate, field_size, relative_horse_number))
), categories AS (
    SELECT fold, feature, x, count(x) AS uses
    FROM training UNPIVOT INCLUDE NULLS (x FOR feature IN (
        sex, surface, track_condition, racecourse, race_class_name))
    GROUP BY ALL
)
SELECT fold, feature, 'numeric' AS kind, max(fill) AS fill_number,
       avg(coalesce(x, fill)) AS mean_value,
       if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill))) AS scale_value,
       NULL::VARCHAR AS fill_category, NULL::BIGINT AS category_count
FROM numbers GROUP BY fold, feature
UNION ALL
SELECT fold, feature, 'categorical', NULL, NULL, NULL,
       first(x ORDER BY uses DESC, x), nullif(count(x), 0)
FROM categories GROUP BY fold, feature
