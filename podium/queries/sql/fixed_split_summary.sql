-- Both sides of the fixed split, and whether it is chronological and shares no race.
-- uses: chronological_split
SELECT min(race_date) FILTER (split = 'train') AS train_start_date,
       max(race_date) FILTER (split = 'train') AS train_end_date,
       min(race_date) FILTER (split = 'test') AS test_start_date,
       max(race_date) FILTER (split = 'test') AS test_end_date,
       count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       count(DISTINCT race_id) FILTER (split = 'train') AS train_races,
       count(DISTINCT race_id) FILTER (split = 'test') AS test_races,
       avg(target) FILTER (split = 'train') AS train_positive_rate,
       avg(target) FILTER (split = 'test') AS test_positive_rate,
       train_races + test_races - count(DISTINCT race_id) AS race_id_overlap,
       train_end_date < test_start_date AS train_before_test
FROM chronological_split
