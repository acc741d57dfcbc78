-- How often the stored history features contradict freshly counted history.
-- uses: add_history_counts
WITH pairs(check_name, runs, feature) AS (
    SELECT 'previous_history_mismatch', horse_history_count, avg_finish_last3 FROM add_history_counts
    UNION ALL
    SELECT 'distance_history_mismatch', distance_history_count, distance_top3_rate FROM add_history_counts
    UNION ALL
    SELECT 'surface_history_mismatch', surface_history_count, surface_top3_rate FROM add_history_counts
    UNION ALL
    SELECT 'jockey_history_mismatch', jockey_history_count, jockey_top3_rate FROM add_history_counts
)
SELECT check_name,
       count(*) FILTER (runs = 0 AND feature IS NOT NULL) AS value_without_history,
       count(*) FILTER (runs > 0 AND feature IS NULL) AS history_without_value,
       value_without_history + history_without_value AS mismatch_count,
       mismatch_count = 0 AS passed
FROM pairs
GROUP BY check_name
