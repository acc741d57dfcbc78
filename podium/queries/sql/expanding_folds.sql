-- The five expanding-window folds over all dates, and the five over the training period.
-- uses: fold_members
SELECT scope, fold,
       min(race_date) FILTER (trains) AS train_start_date,
       max(race_date) FILTER (trains) AS train_end_date,
       min(race_date) FILTER (NOT trains) AS validation_start_date,
       max(race_date) FILTER (NOT trains) AS validation_end_date,
       count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (NOT trains) AS validation_rows,
       count(DISTINCT race_id) FILTER (trains) AS train_races,
       count(DISTINCT race_id) FILTER (NOT trains) AS validation_races,
       avg(target) FILTER (NOT trains) AS validation_positive_rate
FROM fold_members
GROUP BY scope, fold
