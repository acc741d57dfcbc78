-- Every runner's score from every saved 20-feature model.
-- uses: final_numbers, final_categories, final_feature_models
WITH terms AS (
    SELECT model_id, race_id, horse_id, weight * (coalesce(x, median) - mean) / scale AS term
    FROM final_numbers
    JOIN (SELECT model_id, unnest(numeric_terms, recursive := true) FROM final_feature_models)
         USING (feature)
    UNION ALL
    SELECT model_id, race_id, horse_id, weight
    FROM final_categories
    JOIN (SELECT model_id, unnest(category_terms, recursive := true) FROM final_feature_models)
         USING (feature)
    WHERE coalesce(x = category, is_mode)
)
SELECT model_id, race_id, horse_id,
       1 / (1 + exp(-max(intercept) - sum(term))) AS top3_probability,
       (top3_probability > 0.5)::INTEGER AS predicted_target
FROM terms JOIN (SELECT model_id, intercept FROM final_feature_models) USING (model_id)
GROUP BY model_id, race_id, horse_id
