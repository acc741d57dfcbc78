-- Each runner once per scope and fold that uses it, and whether it trains there.
-- uses: chronological_split
WITH scoped AS (
    SELECT 'all_dates' AS scope, * FROM chronological_split
    UNION ALL SELECT 'training_period', * FROM chronological_split WHERE split = 'train'
), blocks AS (
    SELECT scope, race_date, ntile(6) OVER (PARTITION BY scope ORDER BY race_date) AS block
    FROM scoped GROUP BY scope, race_date
)
SELECT scope, fold::INTEGER AS fold, race_id, horse_id, race_date, target, block <= fold AS trains
FROM scoped
JOIN blocks USING (scope, race_date)
JOIN range(1, 6) folds(fold) ON block <= fold + 1
