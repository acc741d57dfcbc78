-- How each version shifts the mean and spread of the metrics across folds.
-- uses: fold_metric_summary
SELECT experiment, model, own.version, metric, own.mean_value, own.std_value,
       own.mean_value - base.mean_value AS mean_difference,
       own.std_value - base.std_value AS std_difference
FROM fold_metric_summary own
LEFT JOIN (FROM fold_metric_summary WHERE version = 'Baseline') base
     USING (experiment, model, metric)
