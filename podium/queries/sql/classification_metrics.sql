-- Confusion counts, accuracy, precision, recall and F1 of every trial.
-- uses: usable_scores
SELECT experiment, model, version, fold,
       count(*) AS evaluation_rows,
       count(*) FILTER (NOT positive AND NOT high) AS tn,
       count(*) FILTER (NOT positive AND high) AS fp,
       count(*) FILTER (positive AND NOT high) AS fn,
       count(*) FILTER (positive AND high) AS tp,
       (tp + tn) / count(*) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM usable_scores
GROUP BY experiment, model, version, fold
