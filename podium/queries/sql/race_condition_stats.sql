-- The profile of the four race conditions in the feed.
-- uses: accepted_runs
WITH numbers(feature, x, infinite) AS (
    SELECT 'field_size', field_size, false FROM accepted_runs
    UNION ALL
    SELECT 'relative_horse_number', gate_number / nullif(field_size, 0),
           gate_number IS NOT NULL AND field_size IS NOT DISTINCT FROM 0
    FROM accepted_runs
)
SELECT feature, 'numeric' AS kind,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value,
       count(*) FILTER (x IS NULL AND NOT infinite) AS missing_count,
       count(DISTINCT x) AS unique_count,
       count(*) FILTER (infinite) AS inf_count,
       count(*) FILTER (x <= 0) AS nonpositive_count
FROM numbers GROUP BY feature
UNION ALL
SELECT feature, 'categorical', NULL, NULL, NULL, NULL, count(*) - count(x), count(DISTINCT x), 0, 0
FROM accepted_runs UNPIVOT INCLUDE NULLS (x FOR feature IN (racecourse, race_class_name))
GROUP BY feature
