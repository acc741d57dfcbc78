-- What each race's three highest-rated runners have in common.
-- uses: ranked_race_predictions
WITH leaders AS (
    SELECT *, race_rank = min(race_rank) OVER (PARTITION BY race_id, track_condition) AS first_mention
    FROM (SELECT DISTINCT * FROM race_predictions)
    JOIN (SELECT race_id, horse_id, race_rank FROM ranked_race_predictions) USING (race_id, horse_id)
    WHERE race_rank <= 3
)
SELECT race_id, count(*)::INTEGER AS leader_count,
       avg(gate_number) AS mean_gate_number, avg(age) AS mean_age,
       avg(distance_m) AS mean_distance_m, avg(carried_weight) AS mean_carried_weight,
       avg(avg_finish_last3) AS mean_avg_finish_last3, avg(top3_rate_last5) AS mean_top3_rate_last5,
       string_agg(track_condition, '・' ORDER BY race_rank) FILTER (first_mention) AS track_conditions
FROM leaders
GROUP BY race_id
