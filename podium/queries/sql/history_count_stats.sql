-- Range, centre, missing values and zeros of the history counts and flags.
-- uses: add_history_counts
SELECT feature, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, median(x) AS median_value,
       count(*) - count(x) AS missing_count, 1 - count(x) / count(*) AS missing_rate,
       count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x = 0) / count(*) AS zero_rate
FROM (SELECT COLUMNS('_history_count$|^has_')::DOUBLE FROM add_history_counts)
     UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
GROUP BY feature
