-- The exact ROC-AUC of every trial, from the sum of the positives' mid-ranks.
-- uses: usable_scores
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM usable_scores
    WINDOW by_score AS (PARTITION BY experiment, model, version, fold ORDER BY top3_probability)
)
SELECT experiment, model, version, fold,
       count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY experiment, model, version, fold
