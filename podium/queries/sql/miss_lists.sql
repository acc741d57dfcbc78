-- The runners rated high that missed the top three, and those rated low that made it.
-- uses: ranked_race_predictions
SELECT race_id, horse_id, if(target = 0, 'high_but_missed', 'low_but_placed') AS miss_kind,
       (row_number() OVER (PARTITION BY race_id, target ORDER BY race_rank))::INTEGER
           AS list_position,
       horse_name, top3_probability, finish_position
FROM ranked_race_predictions
WHERE (top3_probability >= 0.5) = (target = 0)
