-- Each row's label and its side of the fixed split.
WITH days AS (
    SELECT race_date,
           row_number() OVER (ORDER BY race_date) <= greatest(0.75 * count(*) OVER (), 1) AS trains
    FROM runner_features GROUP BY race_date
)
SELECT race_id, horse_id, race_date, (finish_position <= 3)::INTEGER AS target,
       if(trains, 'train', 'test') AS split
FROM runner_features JOIN days USING (race_date)
