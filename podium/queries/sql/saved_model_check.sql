-- Which saved models still match the final features and the current data's split.
-- uses: final_split, final_feature_models
WITH compared AS (
    SELECT model_id, present.size AS current_train_rows, present.train_end AS current_train_end,
           [field FOR field IN [
               if(final_features, NULL, 'feature_columns'),
               if(train_rows = present.size, NULL, 'train_rows'),
               if(train_start = present.train_start, NULL, 'train_start'),
               if(train_end = present.train_end, NULL, 'train_end'),
               if(evaluation_start = present.test_start, NULL, 'evaluation_start'),
               if(evaluation_end = present.test_end, NULL, 'evaluation_end')
           ] IF field IS NOT NULL] AS mismatches
    FROM (
        SELECT *, model_id IN (SELECT model_id FROM final_feature_models) AS final_features,
               (SELECT {size: count(*) FILTER (trains),
                        train_start: min(race_date) FILTER (trains),
                        train_end: max(race_date) FILTER (trains),
                        test_start: min(race_date) FILTER (NOT trains),
                        test_end: max(race_date) FILTER (NOT trains)}
                FROM final_split) AS present
        FROM saved_models
    )
)
SELECT *, len(mismatches) = 0 AS up_to_date FROM compared
