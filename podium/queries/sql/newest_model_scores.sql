-- Every runner's score from the newest saved 20-feature model.
-- uses: score_with_saved_models, final_feature_models
SELECT race_id, horse_id, race_date, model_id, top3_probability, predicted_target
FROM score_with_saved_models JOIN runner_features USING (race_id, horse_id)
WHERE model_id = (SELECT max(model_id) FROM final_feature_models)
