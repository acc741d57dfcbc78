-- How many runners the model overlooked and overrated in each race.
-- uses: ranked_race_predictions
SELECT race_id, count(*) AS runner_count,
       count(*) FILTER (target > predicted_target) AS false_negatives,
       count(*) FILTER (target < predicted_target) AS false_positives
FROM ranked_race_predictions
GROUP BY race_id
