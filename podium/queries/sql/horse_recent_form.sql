-- Each horse's form before each race, from its earlier runs listed one by one.
-- uses: accepted_runs
WITH earlier AS (
    SELECT run.race_id, run.horse_id, past.finish_position, past.top3,
           run.horse_weight - past.horse_weight AS gain,
           run.race_date - past.race_date AS days,
           row_number() OVER (PARTITION BY run.race_id, run.horse_id
                              ORDER BY past.slot DESC, past.racecourse DESC,
                                       past.meeting_round DESC, past.meeting_day DESC) AS back
    FROM accepted_runs run
    LEFT JOIN accepted_runs past ON past.horse_id = run.horse_id AND past.slot < run.slot
)
SELECT race_id, horse_id,
       max(gain) FILTER (back = 1) AS weight_change,
       (max(days) FILTER (back = 1))::DOUBLE AS days_since_last,
       (count(*) FILTER (days BETWEEN 1 AND 180))::DOUBLE AS starts_last_180d,
       avg(finish_position) FILTER (back <= 3) AS avg_finish_last3,
       avg(top3) FILTER (back <= 5) AS top3_rate_last5
FROM earlier
GROUP BY ALL
