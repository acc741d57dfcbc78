-- Each jockey's rides and top-3 rate before each ride.
-- uses: accepted_runs
SELECT race_id, horse_id, jockey_id,
       count(*) OVER earlier AS earlier_rides, avg(top3) OVER earlier AS jockey_top3_rate
FROM accepted_runs
WINDOW earlier AS (PARTITION BY jockey_id ORDER BY slot
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
