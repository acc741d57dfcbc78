-- Mean, deviation and range of each model version's metrics across its folds.
-- uses: classification_metrics, exact_roc_auc
SELECT experiment, model, version, metric, count(x) AS fold_count,
       avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (FROM classification_metrics JOIN exact_roc_auc USING (experiment, model, version, fold))
     UNPIVOT INCLUDE NULLS (x FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
WHERE fold >= 1
GROUP BY ALL
