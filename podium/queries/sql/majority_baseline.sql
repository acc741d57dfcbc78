-- The metrics of predicting the most common training outcome for every test runner.
-- uses: chronological_split
WITH tested AS (
    SELECT target = 1 AS positive,
           (SELECT avg(target) > 0.5 FROM chronological_split WHERE split = 'train') AS high
    FROM chronological_split WHERE split = 'test'
)
SELECT max(high)::INTEGER AS majority_class,
       (SELECT count(*) FROM chronological_split WHERE split = 'train') AS train_rows,
       count(*) AS evaluation_rows,
       count(*) FILTER (NOT positive AND NOT high) AS tn,
       count(*) FILTER (NOT positive AND high) AS fp,
       count(*) FILTER (positive AND NOT high) AS fn,
       count(*) FILTER (positive AND high) AS tp,
       (tp + tn) / count(*) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM tested
