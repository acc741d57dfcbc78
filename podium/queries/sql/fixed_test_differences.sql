-- Each model version's fixed-test metrics and their change from the baseline.
-- uses: classification_metrics, exact_roc_auc
WITH tested AS (
    SELECT experiment, model, version, evaluation_rows AS test_rows,
           accuracy, "precision", recall, f1, roc_auc
    FROM classification_metrics JOIN exact_roc_auc USING (experiment, model, version, fold)
    WHERE fold = 0
)
SELECT own.*,
       own.accuracy - base.accuracy AS accuracy_difference,
       own."precision" - base."precision" AS precision_difference,
       own.recall - base.recall AS recall_difference,
       own.f1 - base.f1 AS f1_difference,
       own.roc_auc - base.roc_auc AS roc_auc_difference
FROM tested own
LEFT JOIN (FROM tested WHERE version = 'Baseline') base USING (experiment, model)
