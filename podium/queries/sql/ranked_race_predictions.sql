-- Every race's runners ranked by estimated top-3 probability.
SELECT race_id, race_date, horse_id, horse_name, jockey_id, gate_number, top3_probability,
       finish_position, (finish_position <= 3)::INTEGER AS target,
       (top3_probability > 0.5)::INTEGER AS predicted_target,
       (row_number() OVER (PARTITION BY race_id ORDER BY top3_probability DESC,
                           gate_number NULLS LAST, horse_id))::INTEGER AS race_rank
FROM (SELECT DISTINCT * FROM race_predictions)
